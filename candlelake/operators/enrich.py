"""Per-row enrichments of whole tables (native column expressions only)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlelake.functions.geo import haversine_distance


def add_geo_distance(pairs: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                     mi_name: str = "distance_mi", km_name: str = "distance_km") -> DataFrame:
    """Add great-circle distances in miles and kilometres between two points per row (degrees)."""
    return pairs.withColumn(mi_name, haversine_distance(lat1, lon1, lat2, lon2, "mi")).withColumn(
        km_name, haversine_distance(lat1, lon1, lat2, lon2, "km")
    )
