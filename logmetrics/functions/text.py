"""Line and token handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_one_cr(line: Column) -> Column:
    """Remove exactly one trailing carriage return (files written with CRLF).

    A length check instead of a regular expression: parsers reference the
    stripped line many times and Catalyst inlines it into each reference.
    """
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_keep_empty(line: Column, sep_regex: str) -> Column:
    """Split at every separator, keeping leading, inner and trailing empty fields."""
    return F.split(line, sep_regex, -1)


def split_words(line: Column) -> Column:
    """Words of a line split at single spaces (U+0020) only.

    Leading and inner empty pieces are kept as "", trailing empty pieces are
    dropped, an empty line gives one empty word and a line of only spaces
    gives none. Tabs and other white space stay inside words; nothing is
    case-folded or normalised. NULL gives NULL.
    """
    trimmed = F.rtrim(line)  # trims U+0020 only
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
