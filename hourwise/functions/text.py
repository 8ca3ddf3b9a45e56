"""Text rules for stored and rendered values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_if_null(c: Column | str) -> Column:
    """The text unchanged, or '' when it is null (the mart has no nulls)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def csv_field(c: Column | str) -> Column:
    """One RFC 4180 field: quoted, with inner quotes doubled, only when needed.

    A value holding a comma, double quote, CR or LF is enclosed in double
    quotes; any other text is written exactly as stored, and null as nothing.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.coalesce(c.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text)
