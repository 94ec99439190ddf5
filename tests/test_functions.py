"""Tests for column expressions against known values and Python reference implementations."""

import csv
import hashlib
import math
from datetime import UTC, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tabclass.functions import geo, parsing, probabilities, times
from tabclass.functions.columns import column, index_in, literal_array
from tabclass.functions.hashing import key_bucket
from tests.sample_data import EDGE_CASE_NUMBERS, EDGE_CASE_STRINGS, EDGE_CASE_TIMESTAMPS
from tests.support import values


@pytest.fixture
def readings(table):
    """Return a helper that maps input strings to their parsed values, omitting null results."""

    def apply_parser(parser, texts):
        parsed_df = table("text string", texts).select("text", parser(col("text")))
        return {text: value for text, value in parsed_df.collect() if value is not None}

    return apply_parser


def test_timestamp_parsing_preserves_wall_clock_time(readings):
    assert readings(
        lambda text: parsing.readable_time(text).cast("string"), EDGE_CASE_TIMESTAMPS
    ) == {
        " 2021-05-06 07:08:09 ": "2021-05-06 07:08:09",
        "2021-05-06T07:08": "2021-05-06 07:08:00",
        "2021-05-06": "2021-05-06 00:00:00",
        "2024-02-29 23:59:59": "2024-02-29 23:59:59",
        "2021-03-14 02:30:00": "2021-03-14 02:30:00",
        "2021-11-07 01:30:00": "2021-11-07 01:30:00",
        "1969-12-31 23:59:59": "1969-12-31 23:59:59",
        "1582-10-10 05:00:00": "1582-10-10 05:00:00",
    }


def test_only_standard_timestamps_convert_to_epoch_millis(readings):
    millis_by_text = readings(
        lambda text: times.epoch_millis(parsing.parse_standard_timestamp(text)),
        EDGE_CASE_TIMESTAMPS,
    )
    assert len(millis_by_text) == 5
    for text, millis in millis_by_text.items():
        assert (
            millis
            == datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp() * 1000
        )


def test_number_parsing_accepts_only_finite_decimals(readings):
    assert readings(parsing.readable_number, EDGE_CASE_NUMBERS) == {
        text: float(text)
        for text in (
            "0",
            "-0",
            " 7 ",
            "+.5",
            "5.",
            "1E+2",
            "180",
            "-180.0001",
            "90",
            "91",
        )
    }


def test_integer_parsing_accepts_only_int64_values(readings):
    texts = [
        " +7 ",
        "007",
        "12.5",
        "1e3",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "-",
        None,
    ]
    assert readings(parsing.readable_integer, texts) == {
        " +7 ": 7,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }


@pytest.mark.parametrize(
    "moment", ["2021-03-14 02:30", "1969-12-31 23:59", "2024-02-29 00:00"]
)
def test_cyclic_coordinates(table, moment):
    time = datetime.fromisoformat(moment).replace(tzinfo=UTC)
    phases = [
        time.hour / 24,
        time.weekday() / 7,
        (time.day - 1) / 31,
        (time.month - 1) / 12,
    ]
    expected = [
        trig_fn(2 * math.pi * phase)
        for phase in phases
        for trig_fn in (math.sin, math.cos)
    ]
    df = table("millis bigint", [int(time.timestamp() * 1000), None])
    valid_row, null_row = df.select(
        *times.cyclic_coordinates(col("millis")).values()
    ).collect()
    assert list(valid_row) == pytest.approx(expected, abs=1e-9)
    assert set(null_row) == {0.0}


def test_weekday_name(readings):
    actual = readings(
        lambda text: times.weekday_name(parsing.readable_time(text)), ["2021-03-14"]
    )
    assert actual == {"2021-03-14": "Sunday"}


def test_geographic_centroid_handles_antimeridian_crossing(table):
    df = table(
        "y double, x double", [(10.0, 179.0), (10.0, -179.0), (91.0, 0.0), (None, 0.0)]
    )
    centroid = df.agg(
        geo.geographic_centroid(geo.geo_point(col("y"), col("x")))
    ).first()[0]
    assert (centroid.latitude, abs(centroid.longitude)) == pytest.approx(
        (10, 180), abs=0.01
    )


def test_key_bucket_matches_md5_reference(table):
    keys = [0, -5, 2**63 - 1, None]
    salted_keys = [f"s:{'' if key is None else key}" for key in keys]
    expected = [
        int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 97 for text in salted_keys
    ]
    assert (
        values(table("k bigint", keys).select(key_bucket(col("k"), "s", 97)))
        == expected
    )


def test_column_names_and_literals_support_special_characters(table):
    texts = [text for text in EDGE_CASE_STRINGS if text is not None]
    df = table("text string", [*texts, "absent", None]).toDF("a.`b")
    indices = values(
        df.select(index_in(literal_array(texts, "string"), column("a.`b")))
    )
    assert indices == [*range(len(texts)), None, None]


def parse_csv_line_strict(line):
    """Parse a line with `csv.reader`; return None unless re-quoting the fields can reproduce it."""
    try:
        fields = next(csv.reader([line], strict=True))
    except csv.Error:
        return None
    quoting_variants = [
        ['"' + field.replace('"', '""') + '"']
        + ([] if set(field) & set('",') else [field])
        for field in fields
    ]
    well_formed = any(
        ",".join(variant) == line for variant in product(*quoting_variants)
    )
    return [field or None for field in fields] if well_formed else None


def test_probability_array_validation(table):
    invalid_arrays = [
        None,
        [],
        [1.0],
        [math.nan, 0.5],
        [None, 0.5],
        [-0.1, 1.0],
        [-1.0, 0.0],
        [0.0, 1.1],
    ]
    df = table("p array<double>", [[0.0, 1.0], [0.2, 0.2], *invalid_arrays])
    is_valid = probabilities.is_valid_probability_array(
        col("p"), literal_array(["a", "b"], "string")
    )
    assert values(df.select(is_valid)) == [True, True] + [False] * len(invalid_arrays)


def test_argmax_and_class_rank_break_ties_by_lowest_index(table):
    df = table("p array<double>", [[0.1, 0.4, 0.1, 0.4]])
    p = col("p")
    ranks = [probabilities.class_rank(lit(index), p) for index in range(4)]
    assert list(df.select(probabilities.argmax_index(p), *ranks).first()) == [
        1,
        2,
        0,
        3,
        1,
    ]
