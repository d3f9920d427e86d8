"""Entry rules of the forms, applied to a whole batch of typed rows.

Each row gets ``violations``: the names of the rules it breaks, joined with
',' in a fixed order; '' means the row is valid. Comparisons are exact (case,
spaces and accents matter), as the forms only ever write the listed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadmetrics.sources.schemas import (
    DELIVERABLE_STATUSES,
    DELIVERABLE_TYPES,
    DELIVERABLES,
    IMPROVEMENT_IMPACTS,
    IMPROVEMENT_STATUSES,
    IMPROVEMENTS,
    MEETING_TYPES,
    MEETINGS,
    dataset,
)


def _not_in(c: str, values) -> Column:
    return F.coalesce(~F.col(c).isin(list(values)), F.lit(True))


def _missing_text(c: str) -> Column:
    # Blank means null or exactly '': a single space is a value.
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def _bad_minutes(c: str) -> Column:
    return F.coalesce(F.col(c) < 1, F.lit(True))


def improvement_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_id", _missing_text("improvement_id")),
        ("missing_title", _missing_text("title")),
        ("missing_date", F.col("proposed_on").isNull()),
        ("bad_status", _not_in("status", IMPROVEMENT_STATUSES)),
        ("bad_impact", _not_in("impact", IMPROVEMENT_IMPACTS)),
        ("bad_flag", F.col("applied").isNull()),
        (
            "date_without_application",
            F.col("applied_on").isNotNull() & ~F.coalesce(F.col("applied"), F.lit(False)),
        ),
    ]


def meeting_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_date", F.col("held_on").isNull()),
        ("bad_type", _not_in("meeting_type", MEETING_TYPES)),
        ("bad_minutes", _bad_minutes("minutes")),
        ("bad_flag", F.col("attended").isNull()),
    ]


def deliverable_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_date", F.col("delivered_on").isNull()),
        ("bad_doc_type", _not_in("doc_type", DELIVERABLE_TYPES)),
        ("bad_minutes", _bad_minutes("minutes")),
        ("bad_status", _not_in("status", DELIVERABLE_STATUSES)),
        ("bad_flag", F.col("has_criteria").isNull() | F.col("uses_template").isNull()),
    ]


_RULES = {
    IMPROVEMENTS: improvement_rules,
    MEETINGS: meeting_rules,
    DELIVERABLES: deliverable_rules,
}


def violations(name: str) -> Column:
    """The ``violations`` expression for dataset ``name``."""
    dataset(name)
    if name not in _RULES:
        raise ValueError(f"dataset {name!r} has no entry rules")
    # concat_ws skips the nulls that when() gives for rules that hold.
    return F.concat_ws(",", *[F.when(broken, F.lit(rule)) for rule, broken in _RULES[name]()])


def validate_records(name: str, typed: DataFrame) -> DataFrame:
    """Typed rows plus their ``violations``; every row is kept."""
    return typed.withColumn("violations", violations(name))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the violations column, rejected rows with it)."""
    ok = F.col("violations") == F.lit("")
    return checked.where(ok).drop("violations"), checked.where(~ok)
