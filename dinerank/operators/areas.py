"""Which search area each place really lies nearest to.

An exact nearest-neighbour join that never pairs all places with all areas. Positions are points on
the unit sphere in space, so the date line and the poles are places like any other. Space is cut into
cubic cells of several widths, each four times the one before:

1. A place finds the smallest width at which its own cell holds an area. The nearest area then lies
   within a cell's diagonal.
2. So it lies in a neighbouring cell of the next width, and only areas there are compared.

A place far from all areas ends at the largest width, where neighbours cover the whole sphere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0088
#: Cell widths are 2 / 4**k of the sphere's radius, from under a kilometre up to the whole sphere.
WIDTHS = tuple(2.0 / 4**k for k in range(7, -1, -1))

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def on_globe(lat: Column, lng: Column) -> Column:
    """Whether such a position exists; false for NULL and NaN."""
    return F.coalesce(lat.between(-90, 90) & lng.between(-180, 180), F.lit(False))


def great_circle_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Distance along the sphere, as exact for near points as for opposite ones."""
    a, b, turn = F.radians(lat), F.radians(other_lat), F.radians(other_lng - lng)
    east = F.cos(b) * F.sin(turn)
    north = F.cos(a) * F.sin(b) - F.sin(a) * F.cos(b) * F.cos(turn)
    along = F.sin(a) * F.sin(b) + F.cos(a) * F.cos(b) * F.cos(turn)
    return F.atan2(F.sqrt(east * east + north * north), along) * F.lit(EARTH_KM)


def _cells(lat: Column, lng: Column) -> Column:
    """The cell of a position at every width, as (level, x, y, z)."""
    a, b = F.radians(lat), F.radians(lng)
    point = (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))
    at = lambda width: (F.floor((c + 1) / F.lit(width)).cast("int").alias(axis) for c, axis in zip(point, "xyz", strict=True))
    return F.array(*(F.struct(F.lit(level).alias("level"), *at(width)) for level, width in enumerate(WIDTHS)))


def _neighbours(cell: Column) -> Column:
    """A cell and the 26 around it."""
    steps = [F.lit(k) for k in (-1, 0, 1)]
    around = [F.struct(cell["level"].alias("level"), (cell["x"] + i).alias("x"), (cell["y"] + j).alias("y"), (cell["z"] + k).alias("z")) for i in steps for j in steps for k in steps]
    return F.array(*around)


def nearest_areas(places: DataFrame, areas: DataFrame) -> DataFrame:
    """Per place: the area whose centre is nearest, how far it is, and whether the labels agree.

    Of equally near areas, the one searched first wins, then the smaller id. Labels are compared
    without case or white space around them. A place without a position on the globe keeps NULLs;
    areas without one are ignored. Places at one position are looked up once.
    """
    centres = areas.filter(on_globe(F.col("center_lat"), F.col("center_lng"))).select(
        "area_id", F.col("neighborhood").alias("area_label"), "position", "center_lat", "center_lng", _cells(F.col("center_lat"), F.col("center_lng")).alias("cells")
    )
    known = places.filter(on_globe(F.col("lat"), F.col("lng"))).select("lat", "lng").distinct()
    positions = known.withColumn("cells", _cells(F.col("lat"), F.col("lng")))

    occupied = centres.select(F.explode("cells").alias("cell")).distinct()
    own = positions.select("lat", "lng", F.explode("cells").alias("cell")).join(occupied, "cell").groupBy("lat", "lng").agg(F.min("cell.level").alias("found"))
    top = F.lit(len(WIDTHS) - 1)
    sized = positions.join(own, ["lat", "lng"], "left").select("lat", "lng", F.get("cells", F.least(F.coalesce(F.col("found") + 1, top), top)).alias("cell"))

    near = centres.select("area_id", "area_label", "position", "center_lat", "center_lng", F.explode(F.flatten(F.transform("cells", _neighbours))).alias("cell"))
    km = great_circle_km(F.col("lat"), F.col("lng"), F.col("center_lat"), F.col("center_lng"))
    best = F.min(F.struct(km.alias("km"), "position", "area_id", "area_label")).alias("best")
    nearest = sized.join(near, "cell").groupBy("lat", "lng").agg(best)

    plain = lambda label: F.lower(F.regexp_replace(label, _EDGE_SPACE, ""))
    return places.select("place_id", "neighborhood", "lat", "lng").join(nearest, ["lat", "lng"], "left").select(
        "place_id",
        "neighborhood",
        F.col("best.area_id").alias("nearest_area_id"),
        F.col("best.area_label").alias("nearest_neighborhood"),
        F.col("best.km").alias("distance_km"),
        (plain(F.col("neighborhood")) == plain(F.col("best.area_label"))).alias("label_agrees"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

NEAREST_AREAS_SQL = """
WITH places AS (
  SELECT row_number() OVER () AS i, place_id, neighborhood, lat, lng,
         coalesce(lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180, false) AS known
  FROM restaurant_current),
pairs AS (
  SELECT i, area_id, a.neighborhood AS label, position,
         2 * 6371.0088 * asin(least(1, sqrt(sin(radians(center_lat - lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(center_lat)) * sin(radians(center_lng - lng) / 2) ** 2))) AS km
  FROM places JOIN search_areas a ON known AND center_lat BETWEEN -90 AND 90 AND center_lng BETWEEN -180 AND 180),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY i ORDER BY km, position, area_id) = 1)
SELECT place_id, neighborhood, area_id AS nearest_area_id, label AS nearest_neighborhood, km AS distance_km,
       regexp_replace(lower(neighborhood), '^\\s+|\\s+$', '', 'g') = regexp_replace(lower(label), '^\\s+|\\s+$', '', 'g') AS label_agrees
FROM places LEFT JOIN nearest USING (i)
"""
