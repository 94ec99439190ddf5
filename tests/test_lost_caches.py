"""Tests that recomputing cached partitions after executor loss does not change results."""

import threading
from contextlib import contextmanager

from tabclass.features.explicit import TreeFeatures
from tabclass.models.examples import encode_examples
from tabclass.models.forest import RandomForest
from tests.sample_data import (
    TRIP_ROLES,
    TRIP_SCHEMA,
    prepare_labelled_trips,
    make_trip_rows,
)


def drop_cached_partitions(spark):
    """Evict all cached partitions while leaving their RDDs marked as persisted."""
    block_manager_master = spark.sparkContext._jsc.sc().env().blockManager().master()
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        block_manager_master.removeRdd(rdd_id, True)


@contextmanager
def losing_caches(spark):
    stop_event = threading.Event()

    def evict_until_stopped():
        while not stop_event.wait(0.1):
            drop_cached_partitions(spark)

    thread = threading.Thread(target=evict_until_stopped)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_forest_training_is_deterministic_under_cache_eviction(spark, table):
    trips = prepare_labelled_trips(table(TRIP_SCHEMA, make_trip_rows(15_000)))
    encoder = TreeFeatures.for_roles(TRIP_ROLES).fit(trips.rows)
    examples = encode_examples(trips.rows, encoder, trips.class_names)
    learner = RandomForest(trees=4, depth=6)
    with losing_caches(spark):
        actual = learner.fit(examples)
    expected = learner.fit(examples)
    assert (actual.size, actual.importances()) == (
        expected.size,
        expected.importances(),
    )
