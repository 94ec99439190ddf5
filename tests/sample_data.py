"""Sample input data for the tests. All records, including the malformed ones, are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tabclass import incidents
from tabclass.models.classifier import LabelledTable
from tabclass.operators.preparation import ColumnRoles
from tabclass.operators.splits import Holdout

N_TRIPS = 1400
TRIP_SCHEMA = "trip bigint, mode string, started string, zone string, km string"
TRIP_ROLES = ColumnRoles(
    "trip", "mode", "started", categorical=("zone",), numeric=("km",)
)

# The first sorts before the second by code point, but after it by UTF-16 code unit.
LATE_BASIC_LETTER = "ｚ"
ASTRAL_LETTER = "\U0001d41a"

EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "unknown",
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2021-01-01 24:00:00",
    ),
    *(
        "2021-01-01 23:59:60",
        "2021-1-1",
        "2021-01-01 10",
        "2021-01-01 10:00:00.5",
        "2021",
    ),
    *(
        "2021-01-01 10:00:00Z",
        "2021-01-01\n",
        "\t2021-01-01",
        "２０２１-01-01",
        "2021-01-01T",
    ),
    *(" 2021-05-06 07:08:09 ", "2021-05-06T07:08", "2021-05-06", "2024-02-29 23:59:59"),
    *(
        "2021-03-14 02:30:00",
        "2021-11-07 01:30:00",
        "1969-12-31 23:59:59",
        "1582-10-10 05:00:00",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1,5",
        "1.5°",
        "1d",
        "0x10",
        ".",
        "1e",
    ),
    *(
        "1\n",
        "\t1",
        "٣",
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
    ),
]
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "X",
        "ID",
        "a.b",
        "`",
        "it's",
        'say "a, b"',
        "back\\",
        "#1",
    ),
    *(
        "two\nlines",
        "null",
        "é",
        "é",
        LATE_BASIC_LETTER,
        ASTRAL_LETTER,
        "${x}",
        "(other)",
    ),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}
_TABLES = [
    value for value in vars(incidents).values() if isinstance(value, incidents.Table)
]


def make_trip_rows(n_rows: int, first_key: int = 0) -> list[tuple]:
    """Generate trips labelled "ferry" in the harbour zone, else "walk" if under 4 km, else "bus"."""
    rng = random.Random(first_key)
    rows = []
    for key in range(first_key, first_key + n_rows):
        zone = rng.choice(["harbour", "hill", "hill", "centre"])
        km = rng.uniform(0, 10)
        mode = "ferry" if zone == "harbour" else "walk" if km < 4 else "bus"
        rows.append((key, mode, _random_timestamp(rng), zone, f"{km:.3f}"))
    return rows


def prepare_labelled_trips(
    raw_df: DataFrame, *passthrough_cols: str, holdout_share: float = 0.2
) -> LabelledTable:
    """Validate raw trips and store the accepted rows as a labelled table for training."""
    valid_df = TRIP_ROLES.screen(
        raw_df, labelled=True, carry=["trip", *passthrough_cols]
    ).accepted
    return LabelledTable.store(valid_df, TRIP_ROLES, Holdout(holdout_share))


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all incident tables, empty where no rows are given, and return the directory path."""
    for table in _TABLES:
        write_parquet(
            data_dir / f"{table.name}.parquet",
            table.schema,
            rows_by_table.get(table.name, []),
        )
    return str(data_dir)


def write_parquet(path: Path, schema: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file with the given DDL schema."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def _random_timestamp(rng: random.Random) -> str:
    return str(
        datetime(2021, 1, 1) + timedelta(minutes=rng.randrange(3 * 365 * 24 * 60))
    )


def _format_csv_line(fields: tuple) -> str:
    texts = [(field or "").replace("\n", " ") for field in fields]
    return ",".join(
        '"' + t.replace('"', '""') + '"' if set(t) & set('", ') else t for t in texts
    )
