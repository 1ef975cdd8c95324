"""Tokenizers as whole-column expressions.

Three tokenizations appear in the jobs:

* literal: drop trailing spaces, then split at every single space.  Leading
  and inner empty tokens survive, an empty text is one empty token and a text
  of only spaces has none.  Case, punctuation, tabs and Unicode are kept.
* whitespace: the same rule with any single ASCII whitespace character as
  the separator.
* normalized: lower-case, split at every run of characters other than ASCII
  letters, digits and underscore, drop empty tokens (``Café`` gives ``caf``).

All three return ``array<string>``; :func:`explode_tokens` turns an array
into one row per token with its 0-based position.  Everything stays inside
Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separators of the whitespace tokenizer: space, tab, line feed, vertical tab,
# form feed and carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# Characters that separate normalized tokens: anything but ASCII word characters.
NON_WORD = "[^A-Za-z0-9_]+"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _split_keeping_inner(text: Column, separator: str) -> Column:
    stripped = F.regexp_replace(text, f"{separator}+\\z", "")
    return (F.when(text.isNull(), _empty())
            .when((stripped == "") & (text != ""), _empty())
            .otherwise(F.split(stripped, separator, -1)))


def literal_tokens(text: Column | str) -> Column:
    """Split at single spaces after removing trailing spaces."""
    text = F.col(text) if isinstance(text, str) else text
    return _split_keeping_inner(text, " ")


def whitespace_tokens(text: Column | str) -> Column:
    """Split at single ASCII whitespace characters, trailing empties removed."""
    text = F.col(text) if isinstance(text, str) else text
    return _split_keeping_inner(text, ASCII_WHITESPACE)


def normalized_tokens(text: Column | str, separators: str = NON_WORD) -> Column:
    """Lower-case, split at runs of ``separators`` and drop empty tokens."""
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(text), separators, -1)
    return F.when(text.isNull(), _empty()).otherwise(F.filter(parts, lambda t: t != ""))


def explode_tokens(df: DataFrame, tokens: Column, keep: list[str],
                   token_name: str = "token", position_name: str = "position") -> DataFrame:
    """One row per array element: the ``keep`` columns, the position and the token."""
    return df.select(*keep, F.posexplode(tokens).alias(position_name, token_name))
