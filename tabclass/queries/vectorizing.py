"""Feature encodings derived from the declared semantic types of the incident columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    lit,
    transform,
    unwrap_udt,
)

from tabclass.features.automatic import AutoFeatures
from tabclass.features.declarations import extract_features, pick_list
from tabclass.features.encoder import fit_and_save
from tabclass.features.encodings import CyclicTime, MissingFlag, TokenCounts
from tabclass.features.inspection import active_slots, scalar_columns, slot_values
from tabclass.functions.vectors import active_entries
from tabclass.incidents import (
    DECLARATIONS,
    INCIDENTS,
    POSITION,
    SCORING_INCIDENTS,
    TIME,
)
from tabclass.operators.labels import index_labels
from tabclass.operators.preparation import LABEL
from tabclass.runtime import new_work_folder


def typed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the declared features: a date-time, two pick lists, a position and the response."""
    features_df = DECLARATIONS.prepare(
        INCIDENTS.read(spark, data_dir), labelled=True, carry=["id"]
    )
    response = col(LABEL).alias("category")
    return features_df.select(
        "id", "date_time", "day_of_week", "pd_district", "position.*", response
    )


def response_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class index of each incident with a category; the most frequent class is 0."""
    responses_df = extract_features(
        INCIDENTS.read(spark, data_dir), [DECLARATIONS.response], ["id"]
    )
    return index_labels(responses_df)


def datetime_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each unlabelled incident's time as four cyclic sin/cos pairs and a missing flag."""
    features_df = extract_features(
        SCORING_INCIDENTS.read(spark, data_dir), [TIME], ["id"]
    )
    return features_df.select(
        "id", *scalar_columns([CyclicTime(TIME.name), MissingFlag(TIME.name)])
    )


def picklist_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot slot (frequent value, other or null) of weekday, district and address."""
    pick_lists = [pick_list(name) for name in ("day_of_week", "pd_district", "address")]
    encoder = AutoFeatures().fit(
        extract_features(INCIDENTS.read(spark, data_dir), pick_lists)
    )
    scoring_df = extract_features(
        SCORING_INCIDENTS.read(spark, data_dir), pick_lists, ["id"]
    )
    return active_slots(scoring_df, "id", encoder)


def geo_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode unlabelled positions, imputing missing or invalid ones with the training centroid."""
    encoder = AutoFeatures().fit(
        extract_features(INCIDENTS.read(spark, data_dir), [POSITION])
    )
    scoring_df = extract_features(
        SCORING_INCIDENTS.read(spark, data_dir), [POSITION], ["id"]
    )
    return scoring_df.select("id", *scalar_columns(encoder.encodings))


def text_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each address as hashed token counts (`slot:count`), their sum and a missing flag."""
    counts_df = TokenCounts("address").add_counts(
        SCORING_INCIDENTS.read(spark, data_dir), "counts"
    )
    entries = active_entries(col("counts")).cast("array<struct<slot: int, n: int>>")
    formatted_entries = transform(
        entries, lambda entry: concat_ws(":", entry["slot"], entry["n"])
    )
    return counts_df.withColumn("counts", unwrap_udt("counts")).select(
        "id",
        aggregate(entries, lit(0), lambda total, entry: total + entry["n"]).alias(
            "n_tokens"
        ),
        *scalar_columns([MissingFlag("address")]),
        array_join(formatted_entries, ",").alias("entries"),
    )


def auto_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize each unlabelled incident's declared features and return the non-zero slots."""
    train_df = DECLARATIONS.prepare(INCIDENTS.read(spark, data_dir), labelled=False)
    encoder_path = f"{new_work_folder(spark, 'encoder')}/automatic.json"
    encoder = fit_and_save(AutoFeatures(), train_df, encoder_path)
    raw_df = SCORING_INCIDENTS.read(spark, data_dir)
    scoring_df = DECLARATIONS.prepare(raw_df, labelled=False, carry=["id"])
    return slot_values(encoder.transform(scoring_df), "id")
