"""Raw layouts, typing, encoding, validation, reading and writing of activity tables."""

from squadmetrics.sources.schemas import DATASETS, Dataset, dataset
from squadmetrics.sources.typing import (
    type_backlog_reviews,
    type_deliverables,
    type_improvements,
    type_meetings,
    type_questions,
    type_records,
    type_teams,
)
from squadmetrics.sources.readers import load_bundle, load_records, read_raw, read_sheet_csv
from squadmetrics.sources.encoding import (
    encode_deliverables,
    encode_improvements,
    encode_meetings,
    encode_records,
)
from squadmetrics.sources.validation import split_valid, validate_records, violations

__all__ = [name for name in dir() if not name.startswith("_")]
