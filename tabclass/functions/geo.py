"""Column expressions for geographic coordinates, in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    cos,
    degrees,
    hypot,
    lit,
    radians,
    sin,
    struct,
    when,
)

MAX_LATITUDE = 90.0
MAX_LONGITUDE = 180.0


def geo_point(latitude: Column, longitude: Column) -> Column:
    """Build a (`latitude`, `longitude`, `accuracy`) struct; null unless both inputs are in range."""
    is_valid = (F.abs(latitude) <= MAX_LATITUDE) & (F.abs(longitude) <= MAX_LONGITUDE)
    point = struct(
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        lit("unknown").alias("accuracy"),
    )
    return when(is_valid, point)


def geographic_centroid(point: Column) -> Column:
    """Aggregate points into their spherical centroid, or (0, 0) if there are none.

    Averaging unit vectors handles points around the antimeridian (longitude 180), where
    averaging degrees would put the centroid on the opposite side of the globe.
    """
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    x = F.sum(cos(latitude) * cos(longitude))
    y = F.sum(cos(latitude) * sin(longitude))
    z = F.sum(sin(latitude))
    return struct(
        coalesce(degrees(atan2(z, hypot(x, y))), lit(0.0)).alias("latitude"),
        coalesce(degrees(atan2(y, x)), lit(0.0)).alias("longitude"),
    )
