"""Report lines for results: ``(key):n``, ``(key,n)``, ``Word=w freq=n`` and friends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def key_count_line(key, count) -> Column:
    """``(key):n`` -- a keyed window count."""
    return F.concat(F.lit("("), _c(key), F.lit("):"), _c(count).cast("string"))


def key_total_line(key, total) -> Column:
    """``(key,n)`` -- a keyed total."""
    return F.concat(F.lit("("), _c(key), F.lit(","), _c(total).cast("string"), F.lit(")"))


def word_freq_line(word, count) -> Column:
    """``Word=w freq=n``."""
    return F.concat(F.lit("Word="), _c(word), F.lit(" freq="), _c(count).cast("string"))


def word_colon_line(word, count) -> Column:
    """``w:n``."""
    return F.concat(_c(word), F.lit(":"), _c(count).cast("string"))


def word_arrow_line(word, count) -> Column:
    """``w -> n``."""
    return F.concat(_c(word), F.lit(" -> "), _c(count).cast("string"))
