"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and, at its end, the job that
applies it to a stored table (``documents``, ``pages`` or ``embeddings``) and returns one row of
checkable figures per input row. Nothing outside this package imports it.

Functions that run on executors are sent along by value, so workers need only the third-party
libraries, not this package.
"""
