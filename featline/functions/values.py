"""Parsing of raw fact text into typed values.

Facts arrive as text.  A continuous attribute is used as a number only when its
text, trimmed of surrounding spaces, is a plain decimal literal with an optional
exponent and the number is finite.  Everything else (``NA``, ``1,250.00``,
``12.50 EUR``, ``0x1F``, ``∞``) is non-numeric and is skipped by numeric
aggregates, while still counting as a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Applied to the text after trimming spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Wall-clock layout of fact and label times in text files.
SECOND_LAYOUT = "yyyy-MM-dd HH:mm:ss"
SECOND_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_LAYOUT = "yyyy-MM-dd"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric_text(c: Column | str) -> Column:
    """True when the trimmed text is a finite decimal number; null for null input."""
    n = numeric_value(c)
    return F.when(_col(c).isNull(), F.lit(None).cast("boolean")).otherwise(n.isNotNull())


def numeric_value(c: Column | str) -> Column:
    """The finite double a text value denotes, or null.

    The regular expression gates the cast, so the JVM parser never sees forms it
    would accept on its own (``NaN``, ``Infinity``, ``1.5d``).  ``try_cast``
    keeps ANSI mode from raising.  Overflowing literals (``1e999``) are dropped
    by the finiteness check.
    """
    t = F.trim(_col(c))
    d = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def strict_timestamp(c: Column | str, layout: str = SECOND_LAYOUT) -> Column:
    """Parse wall-clock text into ``timestamp_ntz``; null unless it is a real instant.

    The text must have exactly the layout's shape; the parse then rejects days
    that do not exist (``2023-02-30``).  No session time zone is involved.
    """
    pattern = {SECOND_LAYOUT: SECOND_PATTERN, DATE_LAYOUT: DATE_PATTERN}[layout]
    txt = _col(c)
    ok = txt.rlike(pattern) & F.try_to_timestamp(txt, F.lit(layout)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(txt, F.lit(layout)))


def canonical_entity(c: Column | str) -> Column:
    """Entity text trimmed of white space with leading zeros removed (one kept if all zero)."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    stripped = F.regexp_replace(t, r"^0+", "")
    return F.when(t.isNull(), None).when((stripped == "") & (t != ""), F.lit("0")).otherwise(stripped)
