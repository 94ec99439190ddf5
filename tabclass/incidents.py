"""Tables, file layouts and column roles for the police incident dataset.

The rest of the library is dataset-agnostic. To support another dataset, add a module like this one.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tabclass.features.declarations import (
    FeatureSchema,
    date_time,
    free_text,
    geolocation,
    pick_list,
    response,
)
from tabclass.functions.geo import MAX_LATITUDE, MAX_LONGITUDE
from tabclass.models.classifier import NO_HOLDOUT, LabelledTable
from tabclass.operators.preparation import ColumnRoles
from tabclass.operators.splits import Holdout
from tabclass.sources.csv_input import CsvLayout
from tabclass.streaming.batches import read_table_stream

ROLES = ColumnRoles(
    key="id",
    label="category",
    time="dates",
    categorical=("day_of_week", "pd_district"),
    numeric=("x", "y"),
)
ROLES_WITH_ADDRESS = replace(ROLES, optional=("address",))
COORDINATE_RANGES = {
    "x": (-MAX_LONGITUDE, MAX_LONGITUDE),
    "y": (-MAX_LATITUDE, MAX_LATITUDE),
}

TIME = date_time("dates", name="date_time")
POSITION = geolocation(latitude="y", longitude="x")
DECLARATIONS = FeatureSchema(
    key="id",
    features=(
        TIME,
        pick_list("day_of_week"),
        pick_list("pd_district"),
        POSITION,
        response("category"),
    ),
)
DECLARATIONS_WITH_ADDRESS = FeatureSchema(
    "id", (*DECLARATIONS.features, free_text("address"))
)

# `corner` for intersections; otherwise the last word of the address, such as `ST` or `AV`.
STREET_TYPE = pick_list("address", name="street_kind").derived_by(
    "if(contains(address, ' / '), 'corner', substring_index(trim(address), ' ', -1))"
)
TIME_IN_TWO_FORMATS = date_time(
    "dates", "date_time", ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm"]
)
DECLARATIONS_WITH_STREET_TYPE = FeatureSchema(
    "id", (TIME_IN_TWO_FORMATS, *DECLARATIONS.features[1:], STREET_TYPE)
)

RECORD_SCHEMA = (
    "dates string, category string, day_of_week string, pd_district string, "
    "x double NOT NULL, y double NOT NULL"
)
SCORING_RECORD_SCHEMA = (
    "id bigint, dates string, day_of_week string, pd_district string, address string, "
    "x double, y double"
)

# When an incident has multiple updates, the one that sorts highest on these columns is kept.
UPDATE_VERSION_COLUMNS = ("sent_at", "update_id")

# Mappings from CSV export headers, in file order, to column names.
TRAINING_CSV = CsvLayout.with_header(
    {
        "Dates": "dates",
        "Category": "category",
        "Descript": "descript",
        "DayOfWeek": "day_of_week",
        "PdDistrict": "pd_district",
        "Resolution": "resolution",
        "Address": "address",
        "X": "x",
        "Y": "y",
    }
)
SCORING_CSV = CsvLayout.with_header(
    {
        "Id": "id",
        "Dates": "dates",
        "DayOfWeek": "day_of_week",
        "PdDistrict": "pd_district",
        "Address": "address",
        "X": "x",
        "Y": "y",
    }
)
HEADERLESS_CSV = CsvLayout(
    ("dates", "category", "day_of_week", "pd_district", "x", "y")
)


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at `<data_dir>/<name>.parquet`, as a single file or a directory."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with an explicit schema to avoid a schema inference job."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        return read_table_stream(spark, f"{data_dir}/{self.name}.parquet", self.schema)


_UNLABELLED_SCHEMA = "dates string, day_of_week string, pd_district string, address string, x string, y string"
_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

INCIDENTS = Table(
    "incidents",
    "id bigint, dates string, category string, descript string, day_of_week string, "
    "pd_district string, resolution string, address string, x string, y string",
)
SCORING_INCIDENTS = Table("scoring_incidents", f"id bigint, {_UNLABELLED_SCHEMA}")
SCORING_UPDATES = Table(
    "scoring_updates",
    f"update_id bigint, id bigint, sent_at timestamp_ntz, {_UNLABELLED_SCHEMA}",
)
TRAINING_LINES = Table("training_lines", _LINES_SCHEMA)
SCORING_LINES = Table("scoring_lines", _LINES_SCHEMA)
HEADERLESS_LINES = Table("headerless_lines", _LINES_SCHEMA)
SAVED_MODELS = Table(
    "saved_models",
    "model_id bigint, model_family string, saved_at timestamp_ntz, class_names array<string>",
)
PREDICTION_LOG = Table(
    "prediction_log",
    "score_id bigint, model_id bigint, incident_id bigint, scored_at timestamp_ntz, "
    "pd_district string, category string, probability array<double>",
)


def load_training_data(spark: SparkSession, data_dir: str, *carry: str) -> DataFrame:
    """Load and prepare complete labelled incidents, keeping `id` and the raw `carry` columns."""
    raw_df = INCIDENTS.read(spark, data_dir)
    return ROLES.screen(raw_df, labelled=True, carry=(ROLES.key, *carry)).accepted


def scoring_rows(spark: SparkSession, data_dir: str, *carry: str) -> DataFrame:
    """Load and prepare complete unlabelled incidents, keeping `id` and the raw `carry` columns."""
    raw_df = SCORING_INCIDENTS.read(spark, data_dir)
    return ROLES.screen(raw_df, labelled=False, carry=(ROLES.key, *carry)).accepted


def load_labelled_incidents(
    spark: SparkSession,
    data_dir: str,
    holdout: Holdout = NO_HOLDOUT,
    roles: ColumnRoles = ROLES,
) -> LabelledTable:
    """Load complete labelled incidents and materialize them once for reuse across model fits."""
    validated = roles.screen(
        INCIDENTS.read(spark, data_dir), labelled=True, carry=[roles.key]
    )
    return LabelledTable.store(validated.accepted, roles, holdout)
