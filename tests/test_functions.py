"""Example-based and property-based tests for column expressions."""

from __future__ import annotations

import hashlib
import re
from datetime import UTC, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from deskferry.functions import digests, lineage, names, text, times
from tests.desks import VALID_TIMESTAMPS, INVALID_TIMESTAMPS
from tests.helpers import create_df, collect_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)
LONGS = st.integers(-(2**63), 2**63 - 1)


def evaluate_column(spark, column, texts) -> dict:
    return dict(
        collect_tuples(
            create_df(spark, "text string", [(value,) for value in texts]).select(
                "text", column
            )
        )
    )


def test_parse_time_returns_timestamp_or_null_if_invalid(spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys([*INVALID_TIMESTAMPS, None])
    assert evaluate_column(spark, times.parse_time("text"), expected) == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1)),
            st.integers(-899, 899),
        ),
        min_size=40,
    )
)
def test_utc_offset_conversion_matches_python(spark, cases):
    aware_datetimes = [
        dt.replace(tzinfo=timezone(timedelta(minutes=offset))) for dt, offset in cases
    ]
    expected = {
        dt.isoformat(): dt.astimezone(UTC).replace(tzinfo=None, microsecond=0)
        for dt in aware_datetimes
    }
    assert evaluate_column(spark, times.parse_time("text"), expected) == expected


def test_durations_ignore_daylight_saving(spark):
    dst_day_df = create_df(
        spark,
        "start timestamp_ntz, end timestamp_ntz",
        [(datetime(2021, 3, 14), datetime(2021, 3, 15))],
    )
    assert collect_tuples(dst_day_df.select(times.seconds_between("start", "end"))) == [
        (86_400,)
    ]


def test_extract_trailing_id_requires_exact_suffix(spark):
    valid_cases = {
        "see 12)": 12,
        " 007)": 7,
        "a 1) b 2)": 2,
        f" {2**63 - 1})": 2**63 - 1,
    }
    invalid_cases = [
        "12)",
        "(12)",
        "see 12",
        "see 12)\n",
        "see 12) ",
        "see -1)",
        "see )",
        "see ١)",
        f" {2**63})",
        "",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_cases)
    assert (
        evaluate_column(spark, lineage.extract_trailing_id("text"), expected)
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.text(), LONGS), min_size=40))
def test_marker_id_round_trips(spark, rows):
    marked_text = lineage.append_marker("text", "id", "Old (id)")
    extracted_df = create_df(spark, "text string, id long", rows).select(
        "text", lineage.extract_marker_id(marked_text, "Old (id)")
    )
    assert collect_tuples(extracted_df) == rows


def test_extract_marker_id_requires_exact_label_and_format(spark):
    expected = {
        "x (Job : 4)": 4,
        "x (job : 4)": None,
        "(Job : 4)": None,
        "x (Job : 4) 5)": None,
    }
    assert (
        evaluate_column(spark, lineage.extract_marker_id("text", "Job"), expected)
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("aZé.- \t\n'😀", max_size=8), min_size=40))
def test_names_split_at_first_disallowed_character(spark, texts):
    first_names = {name: re.match("[A-Za-z.-]*", name)[0] for name in texts}
    assert evaluate_column(spark, names.first_name("text"), texts) == first_names
    assert evaluate_column(spark, names.last_name("text"), texts) == {
        n: n.removeprefix(first_names[n]).strip(" ") for n in texts
    }


def test_matching_is_case_insensitive_for_ascii_only(spark):
    kelvin_sign = "\u212a"
    assert evaluate_column(
        spark, text.normalize_join_key("text"), [" AÉ😀\t ", " ", "Ab"]
    ) == {" AÉ😀\t ": "aÉ😀\t", " ": None, "Ab": "ab"}
    for predicate in (
        text.contains("text", "k.é"),
        text.starts_with("text", "k.é"),
        text.like("text", "K.é%"),
    ):
        expected = {
            "K.é!": True,
            f"{kelvin_sign}.é": False,
            "k.É": False,
            "kxé": False,
            None: None,
        }
        assert evaluate_column(spark, predicate, expected) == expected


def test_row_digests_distinguish_nulls_and_column_boundaries(spark):
    df = create_df(
        spark,
        "a string, b string",
        [("é", None), (None, "é"), ("", "é"), ("-", "é"), ("é|", ""), ("é", "|")],
    )
    assert df.select(digests.row_sha256(["a", "b"])).distinct().count() == 6
    checksum = int(hashlib.md5("2:é|-".encode()).hexdigest()[:8], 16)
    assert collect_tuples(df.select(digests.row_checksum(["a", "b"])))[0] == (checksum,)
