"""Position quality and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def position_class(lat="latitude", lon="longitude") -> Column:
    """'missing', 'invalid', 'zero' or 'valid', checked in that order.

    missing: either coordinate NULL. invalid: NaN or out of range.
    zero: both exactly 0 (a receiver with no fix). valid: the rest.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    bad = F.isnan(lat) | F.isnan(lon) | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
        .when(bad, F.lit("invalid"))
        .when((lat == 0) & (lon == 0), F.lit("zero"))
        .otherwise(F.lit("valid"))
    )


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in kilometres on a sphere of radius 6,371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
