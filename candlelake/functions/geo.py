"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles used by the distance formula, and miles-to-km factor.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Haversine distance between two points given in degrees, in 'mi' or 'km'."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', got {unit!r}")
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    miles = 2 * F.lit(EARTH_RADIUS_MI) * F.asin(F.sqrt(h))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles
