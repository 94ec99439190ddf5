"""Fixtures shared by the tests."""

import pytest

from tabclass.models.candidates import forest
from tabclass.runtime import create_report_table
from tests import sample_data
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory taking a schema and rows. Single-column rows may be scalars."""

    def create_df(schema, rows):
        return create_report_table(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory containing empty incident tables."""
    return sample_data.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def trips(table):
    """Return a raw trips dataset whose label is determined by the predictors."""
    return table(
        sample_data.TRIP_SCHEMA, sample_data.make_trip_rows(sample_data.N_TRIPS)
    )
