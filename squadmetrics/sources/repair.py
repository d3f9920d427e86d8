"""Spelling repairs for sheet cells that the entry rules reject.

A cell is changed only if it equals an allowed value once case, accents and
surrounding white space are ignored, or if it is a real date written as
yyyy-mm-dd. Everything else stays as it was typed.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadmetrics.functions.parsing import FLAG_NO, FLAG_YES
from squadmetrics.sources.schemas import (
    DELIVERABLE_STATUSES,
    DELIVERABLE_TYPES,
    DELIVERABLES,
    IMPROVEMENT_IMPACTS,
    IMPROVEMENT_STATUSES,
    IMPROVEMENTS,
    MEETING_TYPES,
    MEETINGS,
)

_FLAGS = (FLAG_YES, FLAG_NO)
# Sheet columns with their allowed values, and those that hold dates.
ALLOWED = {
    IMPROVEMENTS: {"melhoria_aplicada": _FLAGS, "status": IMPROVEMENT_STATUSES, "impacto": IMPROVEMENT_IMPACTS},
    MEETINGS: {"presente": _FLAGS, "tipo": MEETING_TYPES},
    DELIVERABLES: {
        "criterios_aceite": _FLAGS,
        "template_padronizado": _FLAGS,
        "tipo_documento": DELIVERABLE_TYPES,
        "status": DELIVERABLE_STATUSES,
    },
}
DATES = {IMPROVEMENTS: ("data_proposta", "data_aplicacao"), MEETINGS: ("data",), DELIVERABLES: ("data",)}

# Lower-case Latin letters with an accent, each with its plain letter.
_ACCENTED = {
    chr(c): plain[0]
    for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))
    if chr(c).islower() and len(plain := unicodedata.normalize("NFD", chr(c))) > 1
}


def _stripped(cell: Column) -> Column:
    return F.regexp_replace(cell, r"(?U)^\s+|\s+$", "")


def _plain(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))


def plain_text(cell: Column) -> Column:
    """Lower case, without accents (precomposed or combining) and surrounding white space."""
    bare = F.regexp_replace(F.lower(_stripped(cell)), r"\p{M}+", "")
    return F.translate(bare, "".join(_ACCENTED), "".join(_ACCENTED.values()))


def respelled(name: str, raw: DataFrame) -> DataFrame:
    """The raw rows of dataset ``name`` with repaired cells."""
    changed = {}
    for column, values in ALLOWED[name].items():
        known = F.create_map(*[F.lit(text) for v in values for text in (_plain(v), v)])
        changed[column] = F.coalesce(F.try_element_at(known, plain_text(F.col(column))), F.col(column))
    for column in DATES[name]:
        text = _stripped(F.col(column))
        day = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
        changed[column] = F.coalesce(F.date_format(day, "dd/MM/yyyy"), F.col(column))
    return raw.withColumns(changed)
