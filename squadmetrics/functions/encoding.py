"""Typed values back to the text layout the sheets store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squadmetrics.functions.parsing import FLAG_NO, FLAG_YES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text(c: Column | str) -> Column:
    """A date as zero-padded ``dd/mm/yyyy``; null becomes ``''``."""
    return F.coalesce(F.date_format(_col(c), "dd/MM/yyyy"), F.lit(""))


def flag_text(c: Column | str) -> Column:
    """True is written ``SIM``; false and null are written ``NÃO``."""
    return F.when(_col(c), F.lit(FLAG_YES)).otherwise(F.lit(FLAG_NO))


def number_text(c: Column | str) -> Column:
    """A whole number as decimal text; null becomes ``''``."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def text_or_empty(c: Column | str) -> Column:
    """Text copied as is; null becomes ``''``."""
    return F.coalesce(_col(c), F.lit(""))
