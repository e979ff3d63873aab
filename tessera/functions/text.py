"""Turning article text into qualifying words.

The steps, in order: lower-case; delete the twelve punctuation characters
``. , ; : ! ? ( ) [ ] { }``; replace every run of spaces and newlines by one
space; split at single spaces; keep tokens made wholly of at least five
letters a-z; and drop tokens naming a month or season.  In the default
``substring`` mode a token is dropped when a month or season name occurs
anywhere in it (so 'mayor' and 'offspring' go); in ``exact`` mode only when
it equals one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters deleted from the text before splitting.
PUNCTUATION = ".,;:!?()[]{}"

# Month and season names whose tokens are dropped.
MONTHS = ["january", "february", "march", "april", "may", "june", "july",
          "august", "september", "october", "november", "december"]
SEASONS = ["summer", "autumn", "winter", "spring"]
STOP_WORDS = MONTHS + SEASONS

# A qualifying token: five or more letters a-z and nothing else.  \A and \z
# anchor at the very ends, so a trailing carriage return does not slip through.
WORD_PATTERN = r"\A[a-z]{5,}\z"
STOP_PATTERN = "(" + "|".join(STOP_WORDS) + ")"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_text(text: Column | str) -> Column:
    """Lower-cased text without punctuation, blank runs collapsed to one space."""
    lowered = F.lower(_col(text))
    stripped = F.translate(lowered, PUNCTUATION, "")
    return F.regexp_replace(stripped, "[ \n]+", " ")


def raw_tokens(text: Column | str) -> Column:
    """The normalized text split at single spaces, empty pieces kept."""
    return F.split(normalized_text(text), " ", -1)


def is_word(token: Column) -> Column:
    """Whether a token consists of five or more letters a-z only."""
    return token.rlike(WORD_PATTERN)


def is_stop_word(token: Column, match: str = "substring") -> Column:
    """Whether a token is dropped as a month or season name."""
    if match == "substring":
        return token.rlike(STOP_PATTERN)
    if match == "exact":
        return token.isin(*STOP_WORDS)
    raise ValueError(f"unknown stop-word match mode {match!r}")


def qualifies(token: Column, match: str = "substring") -> Column:
    """Whether a token is a qualifying word."""
    return is_word(token) & ~is_stop_word(token, match)


def word_list(text: Column | str, match: str = "substring") -> Column:
    """The ordered list of qualifying words of a text (NULL for NULL text)."""
    return F.filter(raw_tokens(text), lambda t: qualifies(t, match))
