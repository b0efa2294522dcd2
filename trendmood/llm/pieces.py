"""Tokenising a text piece by piece, remembering the tokens of pieces seen before.

A piece is a run of white space with the run of other characters after it. Byte-level split
patterns never match across the start of such a white-space run, so the tokens of a text are the
tokens of its pieces in order. Words repeat, so most pieces cost one dictionary look-up.
"""

from __future__ import annotations

import ctypes
import gc
import re
import sys
import types
from collections.abc import Callable, Iterable

import pyarrow as pa

_PIECE = re.compile(r"[ \n\r\t]*[^ \n\r\t]+|[ \n\r\t]+")
# White space beyond the four characters above, by any definition. Next to it a piece border may
# fall inside a match of the split pattern, so a text that holds such a character stays whole.
_OTHER_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0 ᠎ -‏    　﻿]")


def split(text: str) -> list[str]:
    return [text] if _OTHER_SPACE.search(text) else _PIECE.findall(text)


def worker_memory(name: str, make: Callable[[], object]):
    """The object of that name in this Python process, made at first use.

    Spark reuses Python workers, so a tokeniser and the pieces it knows serve later tasks too.
    """
    kept = sys.modules.setdefault("trendmood_worker_memory", types.ModuleType("trendmood_worker_memory"))
    if name not in vars(kept):
        setattr(kept, name, make())
    return getattr(kept, name)


def return_memory() -> None:
    """Give the memory this process has freed back to the system; its allocators keep it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def forget_worker_memory() -> None:
    """Drop what ``worker_memory`` keeps in this process, to make room for a job that needs much itself."""
    if sys.modules.pop("trendmood_worker_memory", None):
        gc.collect()  # a coder and its pieces refer to each other
    return_memory()


class PieceCache:
    """Maps texts to the joined values of their pieces.

    ``encode`` takes a list of new pieces and returns a value for each. The memory is
    emptied when it would pass ``limit`` pieces, and pieces longer than ``longest`` characters
    are forgotten after each call, so it stays bounded whatever the input.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], split=split, join=b"".join,
                 limit: int = 300_000, longest: int = 100):
        self.encode, self.split, self.join, self.limit, self.longest = encode, split, join, limit, longest
        self.known: dict = {}

    def __call__(self, texts: list[str]) -> list:
        made: list = []
        for group in _groups(texts):
            parts, known = [self.split(text) for text in group], self.known
            used = set().union(*parts)
            new = list(used.difference(known))
            if len(known) + len(new) > self.limit:
                still = {piece: known[piece] for piece in used.intersection(known)}
                known.clear()
                known.update(still)
            known.update(zip(new, self.encode(new)))
            made += [self.join(map(known.__getitem__, part)) for part in parts]
            for piece in new:
                if len(piece) > self.longest:
                    del known[piece]
        return made


def _groups(texts: list[str], characters: int = 4_000_000) -> Iterable[list[str]]:
    """``texts`` in order, in lists that end once they hold so many characters."""
    group: list[str] = []
    total = 0
    for text in texts:
        group.append(text)
        total += len(text)
        if total >= characters:
            yield group
            group, total = [], 0
    if group:
        yield group
