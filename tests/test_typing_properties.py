"""Typing agrees with a plain-Python statement of the rules on generated cells."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from squadmetrics.functions import day_first_date, whole_number

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def expected_date(cell):
    if cell is None:
        return None
    text = cell.strip(" ")
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    day, month, year = (int(x) for x in text.split("/"))
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def expected_number(cell):
    if cell is None:
        return None
    text = cell.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if LONG_MIN <= value <= LONG_MAX else None


digits = st.text(alphabet="0123456789", min_size=0, max_size=3)
pad = st.sampled_from(["", " ", "  ", "\t", " "])
date_cells = st.one_of(
    st.builds(
        lambda a, d, m, y, b: f"{a}{d}/{m}/{y}{b}",
        pad, digits, digits, st.integers(min_value=1000, max_value=2999).map(str) | digits, pad,
    ),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1900, 2100), st.integers(1, 12), st.integers(1, 31)),
    st.text(max_size=12),
    st.none(),
)
number_cells = st.one_of(
    st.builds(lambda a, sign, n, b: f"{a}{sign}{n}{b}", pad, st.sampled_from(["", "-", "+"]),
              st.integers(min_value=0, max_value=10**20).map(str), pad),
    st.sampled_from(["45.0", "1,5", "1h30", "", " ", "0", "-0", "007"]),
    st.text(max_size=8),
    st.none(),
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _typed(spark, expr, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    return [r[0] for r in df.orderBy("i").select(expr("c")).collect()]


@SETTINGS
@given(cells=st.lists(date_cells, min_size=1, max_size=200))
def test_day_first_dates_match_the_rule(spark, cells):
    assert _typed(spark, day_first_date, cells) == [expected_date(c) for c in cells]


@SETTINGS
@given(cells=st.lists(number_cells, min_size=1, max_size=200))
def test_whole_numbers_match_the_rule(spark, cells):
    assert _typed(spark, whole_number, cells) == [expected_number(c) for c in cells]
