"""Text preparation as Spark column expressions: cleaning profiles, tokens, terms.

Everything here runs inside the JVM (``regexp_replace``, ``regexp_extract_all``, ``split``), so it
stays in whole-stage code generation; no per-token function is called on the model's path.

Regular-expression semantics follow Python's ``re`` on the cleaning rules: ``.`` matches any
character except a line feed and ``$`` matches at the end or before a final line feed. Java gets
the same behaviour from the ``(?d)`` (UNIX_LINES) flag, which every cleaning pattern carries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning rules, applied in order; every leftmost non-overlapping match becomes one space.
# Profiles "service" and "notebook" keep two established rule sets exactly, quirks included: https
# is never removed by the service URL rule, the notebook URL rule removes only the scheme and one
# character, and the service set blanks every letter n.
# "standard" repairs those quirks: whole URLs and #topic# tags go, the letter n stays.
CLEAN_PROFILES: dict[str, tuple[str, ...]] = {
    "service": (
        r"(http?|ftp|file)://[-A-Za-z0-9+%@#/%?=~_|!:,.;]+[-A-Za-z0-9+&@#?%=~|]",
        r"@.+?( |$)",
        r"\{%.+?%\}",
        r"\{#.+?%\}",
        r"【.+?】",
        "\u200b",
        "n",
    ),
    "notebook": (
        r"(https?|ftp|file)://[-A-Za-z0-9+&@#/%=~_|]",
        r"@.+?( |$)",
        r"\{%.+?%\}",
        r"\{#.+?#\}",
        r"【.+?】",
        "\u200b",
    ),
    "standard": (
        r"(?:https?|ftp|file)://[!-~]+",
        r"@.+?( |$)",
        r"\{%.+?%\}",
        r"\{#.+?#\}",
        r"#[^#\n]+#",
        r"【.+?】",
        "\u200b",
    ),
}

DEFAULT_PROFILE = "standard"

# One token per Han character; other tokens are maximal runs of letters (L) and decimal digits (Nd).
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"
ALL_LETTERS = r"^\p{L}+$"
# A space-delimited token holding any character that is not a letter (digits, Han numerals and
# radicals). Tokens never contain spaces, so the space look-behind needs only one character.
NON_LETTER_TOKEN = r"(?<=^| )[^ ]*[^\p{L} ][^ ]*(?= |$)"

# Unicode white space plus the ASCII separators U+001C..U+001F, the set Python's str.strip removes.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def _single_char(rule: str) -> bool:
    return len(rule) == 1


def clean(text: Column, profile: str = DEFAULT_PROFILE) -> Column:
    """Apply a cleaning profile to a text column."""
    try:
        rules = CLEAN_PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown cleaning profile {profile!r}; use one of {sorted(CLEAN_PROFILES)}")
    out = text
    for rule in rules:
        if _single_char(rule):
            out = F.translate(out, rule, " ")
        else:
            out = F.regexp_replace(out, "(?d)" + rule, " ")
    return out


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip()`` does."""
    return F.regexp_replace(text, _STRIP_PATTERN, "")


def tokens(text: Column) -> Column:
    """Split text into tokens: each Han character alone, other letter and digit runs whole."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def alpha_tokens(toks: Column) -> Column:
    """Keep tokens made entirely of letters; a token with a digit is dropped whole."""
    return F.filter(toks, lambda t: t.rlike(ALL_LETTERS))


def join_tokens(toks: Column) -> Column:
    """Join tokens with single spaces."""
    return F.array_join(toks, " ")


def letter_tokens(text: Column) -> Column:
    """The tokens of ``text`` that are made entirely of letters, in order.

    Same result as ``alpha_tokens(tokens(text))`` without a per-token function call: the tokens
    are joined with spaces, every token holding a non-letter is deleted by one regular
    expression, and the gaps it leaves are removed.
    """
    kept = F.regexp_replace(join_tokens(tokens(text)), NON_LETTER_TOKEN, "")
    return F.array_remove(F.split(kept, " "), "")


def prepared(text: Column, profile: str = "service") -> Column:
    """Clean, tokenise, keep all-letter tokens and join them with spaces."""
    return join_tokens(letter_tokens(clean(text, profile)))


def split_terms(joined: Column) -> Column:
    """Lower-case a space-joined token string and split it back into terms.

    Lower-casing never creates or removes a space, so this equals lower-casing each token,
    without a per-token function call. ``joined`` is named once, so that Spark cleans a text once.
    """
    return F.array_remove(F.split(F.lower(joined), " "), "")


def prepared_terms(text: Column, profile: str = "service") -> Column:
    """The model terms of a text before stop-word removal: lower-cased all-letter tokens."""
    return split_terms(prepared(text, profile))


# Word runs with optional square brackets, the term pattern of a count vectoriser; it lets text that
# is already segmented (words separated by spaces) be used as it is.
VECTORIZER_TERM_PATTERN = r"(?U)\[?\w+\]?"


def vectorizer_terms(text: Column) -> Column:
    """Lower-cased word runs (with optional brackets) of already segmented text; one-character
    terms are kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(VECTORIZER_TERM_PATTERN), 0)
