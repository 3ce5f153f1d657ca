"""Great-circle distance between two machines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the distance formula.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees.

    NULL when any coordinate is NULL. The term under the square roots is not clamped, so rounding at
    exact antipodes can make it exceed 1; the resulting NaN is turned into NULL as well, because NaN
    compares greater than every number in Spark SQL and would otherwise pass a speed filter.
    """
    d_lat = F.radians(lat2 - lat1)
    d_lon = F.radians(lon2 - lon1)
    sin_lat = F.sin(d_lat / 2.0)
    sin_lon = F.sin(d_lon / 2.0)
    h = sin_lat * sin_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * sin_lon * sin_lon
    c = F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h)) * 2.0
    return F.nanvl(c * EARTH_RADIUS_KM, F.lit(None).cast("double"))
