"""Datetime expressions that treat naive timestamps as UTC, regardless of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_from_unix_date,
    dayofmonth,
    extract,
    floor,
    get,
    hour,
    lit,
    minute,
    month,
    pmod,
    unix_date,
    weekday,
)

from tabclass.functions.columns import literal_array

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR

# The period of each calendar cycle in a datetime feature, in slot order.
CYCLE_PERIODS = {"hour": 24, "weekday": 7, "day": 31, "month": 12}
CYCLE_DECIMALS = 9


def epoch_millis(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to epoch milliseconds, interpreting it as UTC."""
    days = unix_date(timestamp.cast("date")).cast("bigint")
    minutes = (days * 24 + hour(timestamp)) * 60 + minute(timestamp)
    return minutes * 60_000 + (extract(lit("SECOND"), timestamp) * 1000).cast("bigint")


def weekday_name(timestamp: Column) -> Column:
    """Return the English name of the weekday."""
    return date_format(timestamp.cast("date"), "EEEE")


def cycle_positions(millis: Column) -> dict[str, Column]:
    """Extract the zero-based hour, weekday (Monday = 0), day of month and month from epoch millis."""
    millis_of_day = pmod(millis, lit(MILLIS_PER_DAY))
    date = date_from_unix_date(floor(millis / MILLIS_PER_DAY).cast("int"))
    return {
        "hour": floor(millis_of_day / MILLIS_PER_HOUR).cast("int"),
        "weekday": weekday(date),
        "day": dayofmonth(date) - 1,
        "month": month(date) - 1,
    }


def cyclic_coordinates(millis: Column) -> dict[str, Column]:
    """Encode each calendar cycle as a sine and cosine, so that 23:00 is close to midnight.

    The keys are `hour_sin`, `hour_cos` and so on. A null timestamp maps to the origin (0, 0).
    Each cycle has few positions, so values come from a lookup table rather than per-row computation.
    """
    coordinates = {}
    for cycle, position in cycle_positions(millis).items():
        period = CYCLE_PERIODS[cycle]
        for name, trig_func in (("sin", math.sin), ("cos", math.cos)):
            # Adding 0.0 normalizes a rounded -0.0 to 0.0.
            lookup_table = [
                round(trig_func(2 * math.pi * step / period), CYCLE_DECIMALS) + 0.0
                for step in range(period)
            ]
            value = get(literal_array(lookup_table, "double"), position)
            coordinates[f"{cycle}_{name}"] = coalesce(value, lit(0.0))
    return coordinates
