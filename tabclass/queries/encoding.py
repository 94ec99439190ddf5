"""Explicit feature encodings, fitted on the labelled incidents."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, posexplode

from tabclass.features.assembly import assemble
from tabclass.features.encoder import FEATURES, fit_and_save
from tabclass.features.explicit import OneHotFeatures, TreeFeatures
from tabclass.features.inspection import (
    category_table,
    active_slots,
    scalar_columns,
    slot_table,
    slot_values,
)
from tabclass.features.summary import summarize
from tabclass.functions.columns import literal_array
from tabclass.functions.vectors import slot_attributes
from tabclass.incidents import (
    INCIDENTS,
    ROLES,
    SCORING_INCIDENTS,
    scoring_rows,
    load_training_data,
)
from tabclass.operators.dictionaries import apply_dictionary, build_dictionaries
from tabclass.operators.preparation import CALENDAR_COLUMNS, LABEL, enforce_schema
from tabclass.runtime import new_work_folder


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save category, weekday and district dictionaries, most frequent value first."""
    columns = (ROLES.label, *ROLES.categorical)
    path = new_work_folder(spark, "dictionaries")
    dictionaries = build_dictionaries(INCIDENTS.read(spark, data_dir), columns, path)
    return dictionaries.withColumn("value_index", col("value_index").cast("int"))


def address_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each unlabelled incident's address using a dictionary of all training addresses."""
    dictionary = build_dictionaries(INCIDENTS.read(spark, data_dir), ["address"])
    scoring_df = SCORING_INCIDENTS.read(spark, data_dir)
    indexed_df = apply_dictionary(scoring_df, dictionary, "address", on_invalid="keep")
    return indexed_df.select("id", "address_index", col("address_known").alias("known"))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row's active one-hot slot for weekday, district, hour and month."""
    features = OneHotFeatures(categorical=ROLES.categorical, ordinal=CALENDAR_COLUMNS)
    encoder = features.fit(load_training_data(spark, data_dir))
    return active_slots(scoring_rows(spark, data_dir), "id", encoder)


def assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble position, hour and month into a feature vector and explode it into named slots."""
    df = ROLES.prepare(
        SCORING_INCIDENTS.read(spark, data_dir), labelled=False, carry=["id"]
    )
    df = assemble(df, ["x", "y"], "position", on_invalid="skip")
    df = assemble(df, ["position", "hour", "month"], FEATURES, on_invalid="skip")
    names = literal_array(
        [slot["name"] for slot in slot_attributes(df, FEATURES)], "string"
    )
    slots = df.select(
        "id", posexplode(vector_to_array(FEATURES)).alias("slot", "slot_value")
    )
    return slots.select(
        "id", "slot", get(names, "slot").alias("slot_name"), "slot_value"
    )


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the scoring coordinates using the training range, without clipping."""
    schema = "id bigint, x double NOT NULL, y double NOT NULL"
    training_df = enforce_schema(INCIDENTS.read(spark, data_dir), schema).accepted
    scoring_df = enforce_schema(
        SCORING_INCIDENTS.read(spark, data_dir), schema
    ).accepted
    encoder = OneHotFeatures(numeric=("x", "y")).fit(training_df)
    scaled_df = scoring_df.select("id", *scalar_columns(encoder.encodings))
    return scaled_df.withColumnsRenamed({"x": "x_scaled", "y": "y_scaled"})


def vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which random forest features are categorical and the index of each raw value."""
    encoder = TreeFeatures.for_roles(ROLES).fit(load_training_data(spark, data_dir))
    return category_table(spark, encoder)


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the one-hot slots with the vector width and class count that size the neural network."""
    summary = summarize(
        load_training_data(spark, data_dir),
        counted=(LABEL, *ROLES.categorical),
        measured=(*ROLES.numeric, *CALENDAR_COLUMNS),
    )
    layout = slot_table(spark, OneHotFeatures.for_roles(ROLES).from_summary(summary))
    return layout.withColumn("n_classes", lit(len(summary.dictionaries[LABEL])))


def onehot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the scoring rows for the neural network and logistic regression.

    Return each row's coordinate slots and active one-hot slots.
    """
    path = f"{new_work_folder(spark, 'encoder')}/onehot.json"
    encoder = fit_and_save(
        OneHotFeatures.for_roles(ROLES), load_training_data(spark, data_dir), path
    )
    encoded_df = encoder.transform(scoring_rows(spark, data_dir))
    return slot_values(encoded_df, "id", n_always_shown=len(ROLES.numeric))


def tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six random forest features for each scoring row, one column per feature."""
    path = f"{new_work_folder(spark, 'encoder')}/tree.json"
    encoder = fit_and_save(
        TreeFeatures.for_roles(ROLES), load_training_data(spark, data_dir), path
    )
    encoded_df = encoder.transform(scoring_rows(spark, data_dir))
    slot_columns = [
        get("slots", slot).alias(f"slot_{slot}") for slot in range(encoder.width)
    ]
    return encoded_df.withColumn("slots", vector_to_array(FEATURES)).select(
        "id", *slot_columns
    )
