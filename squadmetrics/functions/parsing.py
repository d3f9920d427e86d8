"""Typing of sheet cells.

Sheets store every cell as text. These expressions turn that text into
dates, flags and whole numbers without ever failing a row: anything that is
not in the expected layout becomes null and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag words written by the entry forms: yes and no ("NÃO" with a precomposed Ã).
FLAG_YES = "SIM"
FLAG_NO = "NÃO"

# Day/month/year with one or two digits for day and month and four for the year.
_DAY_FIRST_LAYOUT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_WHOLE_NUMBER_LAYOUT = r"^-?[0-9]+\z"


def _stripped(cell: Column | str) -> Column:
    # trim() removes only the ASCII space, which is what the sheets pad with.
    return F.trim(F.col(cell) if isinstance(cell, str) else cell)


def day_first_date(cell: Column | str) -> Column:
    """Parse ``d/m/yyyy`` text (padding spaces allowed) into a date.

    ISO text, two-digit years, impossible dates such as 31/02/2025, words,
    blanks and nulls all give null.
    """
    text = _stripped(cell)
    return F.when(text.rlike(_DAY_FIRST_LAYOUT), F.try_to_date(text, "d/M/yyyy"))


def sheet_flag(cell: Column | str) -> Column:
    """Exactly ``SIM`` is true, exactly ``NÃO`` is false, anything else is null."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return F.when(c == F.lit(FLAG_YES), F.lit(True)).when(c == F.lit(FLAG_NO), F.lit(False))


def whole_number(cell: Column | str) -> Column:
    """An optional minus sign and ASCII digits (padding spaces allowed) as a bigint.

    ``45.0``, ``1,5``, ``1h30``, blanks and out-of-range numbers give null;
    zero and negative values are kept.
    """
    text = _stripped(cell)
    return F.when(text.rlike(_WHOLE_NUMBER_LAYOUT), text.try_cast("bigint"))
