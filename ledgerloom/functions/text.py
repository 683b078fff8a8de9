"""Text expressions: tag keys, trimming, widths in UTF-16 units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped by client-side trimming: every Unicode space character,
# not only the ASCII space that Spark's ``trim`` removes.
_WS = r"[\s\p{Z}]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tag_key(col: Column | str) -> Column:
    """Tag compared without case and trailing spaces; NULL stays NULL."""
    return F.lower(F.rtrim(_c(col)))


def sql_collate_key(col: Column | str) -> Column:
    """Names and tags as the source system compares them (case-insensitive)."""
    return F.lower(_c(col))


def clean_text(col: Column | str) -> Column:
    """Trim all surrounding white space; blank becomes NULL."""
    trimmed = F.regexp_replace(_c(col), rf"^{_WS}+|{_WS}+$", "")
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def trim_text(col: Column | str) -> Column:
    """Trim all surrounding white space, keeping blank as the empty string."""
    return F.regexp_replace(_c(col), rf"^{_WS}+|{_WS}+$", "")


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units, the unit of the source schema's widths."""
    return (F.octet_length(F.encode(_c(col), "UTF-16LE")) / 2).cast("int")


def cut_to_width(col: Column | str, width: int) -> Column:
    """Cut text to at most ``width`` characters, the generated-text column width."""
    c = _c(col)
    return F.when(F.char_length(c) > width, F.substring(c, 1, width)).otherwise(c)
