"""Where records cluster on the map."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.iteration import materialize


def hotspots(records: DataFrame, size: int = 5000) -> DataFrame:
    """``(cell_lat, cell_lon, incidents, score)`` of every grid cell that holds a record.

    Cells are ``size`` millionths of a degree wide. The score is the Getis-Ord Gi*
    statistic of a cell and the eight around it, null where it is not defined (one
    cell, equal counts, or a neighbourhood that holds all cells). Records without a
    finite place other than 0 are left out. Only three totals reach the driver.
    """

    def cell(column: str):
        return F.floor(F.round(F.col(column) * 1e6) / size).cast("long")

    sound = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) & (F.col(c) != 0) for c in ("latitude", "longitude")]
    located = records.where(sound[0] & sound[1]).select(cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon"))
    cells = materialize(located.groupBy("cell_lat", "cell_lon").agg(F.count("*").alias("incidents")))
    x = F.col("incidents").cast("decimal(19,0)")
    n, total, squares = (int(v or 0) for v in cells.agg(F.count("*"), F.sum(x), F.sum(x * x)).first())
    # n squared times the variance, in whole numbers, so that equal counts give exactly 0.
    spread = n * squares - total * total

    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    lent = cells.select("*", F.explode(steps).alias("s")).select(
        (F.col("cell_lat") + F.col("s.a")).alias("cell_lat"), (F.col("cell_lon") + F.col("s.b")).alias("cell_lon"), "incidents"
    )
    around = lent.groupBy("cell_lat", "cell_lon").agg(F.count("*").alias("k"), F.sum("incidents").alias("t"))
    k = F.col("k").cast("double")
    scale = F.sqrt(k * (n - k) / max(n - 1, 1)) * sqrt(spread)
    score = F.when(scale > 0, (F.col("t") * float(n) - k * float(total)) / scale)
    return cells.join(around, ["cell_lat", "cell_lon"]).select("cell_lat", "cell_lon", "incidents", score.alias("score"))
