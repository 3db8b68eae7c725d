"""Course-site URL parsing: http://<subject>.<site>/<teacher>[/...]."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pieces(url: Column) -> Column:
    return F.split(url, "/", -1)


def url_subject(url: Column) -> Column:
    """First '.'-separated label of the host (the third '/'-separated piece)."""
    return F.substring_index(F.get(_pieces(url), 2), ".", 1)


def url_first_segment(url: Column) -> Column:
    """The first path segment, kept whole (query string included)."""
    return F.get(_pieces(url), 3)


def url_last_segment(url: Column) -> Column:
    """The text after the last '/' of the URL, query string included."""
    return F.substring_index(url, "/", -1)


def url_reason(url: Column) -> Column:
    """Why a URL line is not a visit, or NULL when it is one."""
    pieces = _pieces(url)
    return (
        F.when(url.isNull(), F.lit("null line"))
        .when(F.size(pieces) < 4, F.lit("no path"))
        .when(F.get(pieces, 3) == "", F.lit("empty first path segment"))
        .when(url_subject(url) == "", F.lit("empty host label"))
    )
