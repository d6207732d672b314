"""The nearest listed place to each of many positions on a sphere.

Positions become points in space, where the straight distance orders places as the
great-circle distance does, and neither the poles nor the date line need care. Space is cut
into cubes, and a place is listed in its own cube and the 26 around it. A place found no
farther away than a cube is wide is the nearest. What finds none tries again with wider
cubes, until two cubes span the sphere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.sources.storage import staged

EARTH_RADIUS_KM = 6371.0
#: Widths of the cubes on a sphere of radius 1: about 50 km on Earth, up to the whole sphere.
WIDTHS = (1 / 128, 1 / 32, 1 / 8, 1 / 2, 2.0)


def on_sphere(latitude: str, longitude: str) -> Column:
    """Both angles are given and within their range."""
    return F.coalesce(F.abs(latitude) <= 90, F.lit(False)) & F.coalesce(F.abs(longitude) <= 180, F.lit(False))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the surface, in kilometres, between positions in degrees."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.sin(half_lat) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lon) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(latitude: str, longitude: str, width: float) -> list[Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.floor(axis / width) for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_places(points: DataFrame, places: DataFrame, order: list[str]) -> DataFrame:
    """``id``, ``place`` (the nearest place's columns) and ``distance_km`` of each point that has one.

    ``points`` has ``id``, ``latitude`` and ``longitude``; so has ``places``, next to its other
    columns. Of equally near places the first by the columns ``order`` is taken. Points and
    places off the sphere are left out. The places are the smaller table: each is listed 27
    times, each point looks into one cube.
    """
    listed = places.where(on_sphere("latitude", "longitude"))
    open_ = points.where(on_sphere("latitude", "longitude")).select("id", "latitude", "longitude")
    found = None
    for width in WIDTHS:
        around = F.sequence(F.lit(-1), F.lit(1))
        cubes = listed.select(F.struct(*listed.columns).alias("place"), *(
            axis.alias(f"c{i}") for i, axis in enumerate(_cube("latitude", "longitude", width))))
        for i in range(3):
            cubes = cubes.withColumn(f"d{i}", F.explode(around)).withColumn(f"c{i}", F.col(f"c{i}") + F.col(f"d{i}")).drop(f"d{i}")
        own = open_.select("*", *(axis.alias(f"c{i}") for i, axis in enumerate(_cube("latitude", "longitude", width))))
        near = own.join(cubes, ["c0", "c1", "c2"], "left")
        km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("place.latitude"), F.col("place.longitude"))
        first = F.struct(km.alias("km"), *(F.col(f"place.{name}").alias(f"o{i}") for i, name in enumerate(order)), "place")
        best = staged(near.groupBy("id", "latitude", "longitude").agg(
            F.min(F.when(F.col("place").isNotNull(), first)).alias("best")), "nearest")
        # The surface distance that a straight line as long as the cube is wide spans, less rounding.
        reach = F.asin(F.lit(min(1.0, width / 2))) * (2 * EARTH_RADIUS_KM * (1 - 1e-9))
        sure = F.col("best").isNotNull() & (F.lit(width == WIDTHS[-1]) | (F.col("best.km") <= reach))
        part = best.where(sure).select("id", "best.place", F.col("best.km").alias("distance_km"))
        found = part if found is None else found.unionByName(part)
        open_ = best.where(~sure).drop("best")
        if open_.isEmpty():
            break
    return found
