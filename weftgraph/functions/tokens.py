"""Tokenizer expressions for the three word-splitting rules.

* whitespace words: runs of space, tab, LF, CR and form feed separate
  tokens and empty tokens are dropped;
* non-word pieces: every character that is not a Unicode letter, Unicode
  number or underscore separates, and empty pieces at either end are kept;
* single-space tokens: exactly one space separates, so empty tokens survive.

All three are built-in ``split`` calls, so they run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of whitespace words: space, tab, LF, CR, form feed.
WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"
# Separators of non-word pieces: anything but a Unicode letter, number or underscore.
NON_WORD_RUN = "[^\\p{L}\\p{N}_]+"


def whitespace_words(line) -> Column:
    """Array of non-empty whitespace-separated tokens of ``line``."""
    parts = F.split(F.col(line) if isinstance(line, str) else line, WHITESPACE_RUN, -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def non_word_pieces(line) -> Column:
    """Pieces between maximal runs of non-word characters, empty ends kept."""
    return F.split(F.col(line) if isinstance(line, str) else line, NON_WORD_RUN, -1)


def single_space_tokens(line) -> Column:
    """Tokens between single spaces; repeated spaces give empty tokens."""
    return F.split(F.col(line) if isinstance(line, str) else line, " ", -1)
