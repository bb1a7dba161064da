"""Areas where dispatches crowd together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.components import connected_components
from emberline.operators.relational import stored

_PLACE = r"^\(([+-]?[0-9]+(?:\.[0-9]+)?), ([+-]?[0-9]+(?:\.[0-9]+)?)\)\z"
# A cell's longitude number within its id; the latitude number stands above it.
_LON_SPAN = 1 << 20


def call_hotspots(calls: DataFrame, share: int = 400, cells_per_degree: int = 1000) -> DataFrame:
    """Groups of neighbouring dense cells: ``lat_cell, lon_cell`` (their first cell),
    ``cells``, ``dispatches`` in them and the mean ``latitude`` and ``longitude``.

    A dispatch (one per ``RowID``) lies in a cell of 1/``cells_per_degree`` degree. A
    cell is dense if it and the eight around it hold at least 1/``share`` of all
    dispatches; so there are at most 9 x ``share`` dense cells, whatever the number
    of dispatches. Everything after the first count works on cells. Records without
    a readable ``Location`` don't count.
    """
    degrees = lambda group: F.regexp_extract("Location", _PLACE, group).cast("decimal(38,18)")
    cell = lambda c: F.floor(F.col(c) * cells_per_degree).cast("bigint")
    places = (calls.filter(F.col("Location").rlike(_PLACE)).select("RowID", "Location").distinct()
              .groupBy("RowID").agg(F.min("Location").alias("Location"))
              .select(degrees(1).alias("latitude"), degrees(2).alias("longitude")))
    cells = stored(places.groupBy(cell("latitude").alias("lat_cell"), cell("longitude").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("dispatches"), F.sum("latitude").alias("latitude"), F.sum("longitude").alias("longitude")))
    total = cells.agg(F.coalesce(F.sum("dispatches"), F.lit(0))).first()[0]
    beside = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)]
    shifted = lambda df, steps, *more: df.select(F.explode(F.array(*[
        F.struct((F.col("lat_cell") + a).alias("lat_cell"), (F.col("lon_cell") + b).alias("lon_cell")) for a, b in steps])).alias("c"), *more
    ).select("c.*", *[F.col(c) for c in more])
    around = shifted(cells, beside, "dispatches").groupBy("lat_cell", "lon_cell").agg(F.sum("dispatches").alias("around"))
    key = F.col("lat_cell") * _LON_SPAN + F.col("lon_cell")  # in order of latitude, then longitude
    dense = stored(cells.join(around.filter(F.col("around") * share >= total), ["lat_cell", "lon_cell"]).withColumn("cell", key))
    links = shifted(dense, beside[:4], "cell").join(dense.select("lat_cell", "lon_cell", F.col("cell").alias("other")), ["lat_cell", "lon_cell"])
    named = dense.join(connected_components(links.select("cell", "other")).withColumnRenamed("node", "cell"), "cell", "left")
    mean = lambda c: (F.sum(c).cast("double") / F.sum("dispatches")).alias(c)
    return (named.groupBy(F.coalesce("component", "cell").alias("spot")).agg(
        F.min(F.struct("lat_cell", "lon_cell")).alias("first"), F.count(F.lit(1)).alias("cells"),
        F.sum("dispatches").alias("dispatches"), mean("latitude"), mean("longitude"))
        .select("first.lat_cell", "first.lon_cell", "cells", "dispatches", "latitude", "longitude"))


# DuckDB statement over the ``fire_calls`` table.
CALL_HOTSPOTS_SQL = r"""
WITH RECURSIVE places AS (
  SELECT DISTINCT ON (RowID) CAST(regexp_extract(Location, '^\((.*), (.*)\)$', 1) AS DECIMAL(28,12)) AS lat,
         CAST(regexp_extract(Location, '^\((.*), (.*)\)$', 2) AS DECIMAL(28,12)) AS lon
  FROM fire_calls WHERE regexp_full_match(Location, '\([+-]?[0-9]+(\.[0-9]+)?, [+-]?[0-9]+(\.[0-9]+)?\)')),
cells AS MATERIALIZED (SELECT CAST(floor(lat * 1000) AS BIGINT) AS a, CAST(floor(lon * 1000) AS BIGINT) AS b, count(*) AS n, sum(lat) AS lat, sum(lon) AS lon
                       FROM places GROUP BY 1, 2),
dense AS MATERIALIZED (SELECT c.* FROM cells c JOIN cells o ON abs(c.a - o.a) <= 1 AND abs(c.b - o.b) <= 1
                       GROUP BY ALL HAVING sum(o.n) * 400 >= (SELECT count(*) FROM places)),
reach AS (SELECT a, b, a AS ra, b AS rb FROM dense UNION
          SELECT r.a, r.b, d.a, d.b FROM reach r JOIN dense d ON abs(r.ra - d.a) <= 1 AND abs(r.rb - d.b) <= 1),
spots AS (SELECT a, b, min((ra, rb)) AS spot FROM reach GROUP BY a, b)
SELECT spot[1] AS lat_cell, spot[2] AS lon_cell, count(*) AS cells, CAST(sum(n) AS BIGINT) AS dispatches,
       CAST(sum(lat) AS DOUBLE) / sum(n) AS latitude, CAST(sum(lon) AS DOUBLE) / sum(n) AS longitude
FROM dense JOIN spots USING (a, b) GROUP BY spot
"""
