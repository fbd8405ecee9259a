"""Time segments: k-means centres over (weekday, hour).

Assignment is a column expression built from the centres (at most ``k`` of
them, a small fixed bound), so it needs no join and no Python per row. The
nearest centre is found on squared Euclidean distance on the raw values;
``least`` over (squared distance, id) pairs picks the lowest id on an exact
tie.

Fitting works on the weekday-hour grid, which has at most 168 cells: the
deduplicated rows are first counted per cell (a partial aggregate in each
task), and k-means runs on the weighted cells. Weighted Lloyd iterations on
the cells give the same centres as on the rows they stand for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from clicksift.config import KMEANS_PARAMETERS, SEGMENT_COLUMN

CENTRE_SCHEMA = StructType([
    StructField("centre_id", IntegerType(), False),
    StructField("weekday", DoubleType(), False),
    StructField("hour", DoubleType(), False),
])


@dataclass(frozen=True)
class Centre:
    centre_id: int
    weekday: float
    hour: float


def centres_from_frame(centres: DataFrame) -> list[Centre]:
    """Read a (centre_id, weekday, hour) table: as many rows as the k that was fitted."""
    rows = centres.select("centre_id", "weekday", "hour").distinct().collect()
    if not rows:
        raise ValueError("no time-segment centres")
    out = sorted({Centre(int(r[0]), float(r[1]), float(r[2])) for r in rows},
                 key=lambda c: c.centre_id)
    if len({c.centre_id for c in out}) != len(out):
        raise ValueError("time-segment centre ids repeat with different positions")
    return out


def centres_frame(spark: SparkSession, centres: list[Centre]) -> DataFrame:
    """The centres as a (centre_id, weekday, hour) DataFrame."""
    return spark.createDataFrame(
        [(c.centre_id, float(c.weekday), float(c.hour)) for c in centres], CENTRE_SCHEMA)


def _squared_distance(c: Centre, weekday: Column, hour: Column) -> Column:
    dw = weekday.cast("double") - F.lit(float(c.weekday))
    dh = hour.cast("double") - F.lit(float(c.hour))
    return dw * dw + dh * dh


def nearest_centre(centres: list[Centre], weekday: str | Column = "weekday",
                   hour: str | Column = "hour") -> Column:
    """Struct (d2, centre_id) of the nearest centre; ties go to the lowest id."""
    w = F.col(weekday) if isinstance(weekday, str) else weekday
    h = F.col(hour) if isinstance(hour, str) else hour
    pairs = [
        F.struct(_squared_distance(c, w, h).alias("d2"), F.lit(c.centre_id).alias("centre_id"))
        for c in centres
    ]
    return pairs[0] if len(pairs) == 1 else F.least(*pairs)


def assign_segments(df: DataFrame, centres: list[Centre], out_col: str = SEGMENT_COLUMN,
                    distance_col: str | None = None) -> DataFrame:
    """Add the nearest centre's id (and optionally its Euclidean distance)."""
    nearest = nearest_centre(centres)
    cols = {out_col: nearest["centre_id"].cast("int")}
    if distance_col:
        cols[distance_col] = F.sqrt(nearest["d2"])
    return df.withColumns(cols)


def cell_counts(rows: DataFrame) -> DataFrame:
    """Rows per (weekday, hour) cell: at most 168 output rows."""
    return rows.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("n_points"))


def fit_centres(rows: DataFrame, k: int = KMEANS_PARAMETERS["k"],
                max_iter: int = KMEANS_PARAMETERS["maxIterations"],
                seed: int = KMEANS_PARAMETERS["seed"],
                tol: float = KMEANS_PARAMETERS["epsilon"], cells: DataFrame | None = None) -> list[Centre]:
    """Fit Euclidean k-means with a random start on the (weekday, hour) of ``rows``.

    Each row counts once; centres are renumbered 0, 1, ... in ascending
    (weekday, hour) order, so the segment id does not depend on the start.
    ``cells`` may pass ``cell_counts(rows)`` already computed.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    cells = cell_counts(rows) if cells is None else cells
    # One sorted partition of at most 168 cells: the random start sees them in the same order every time.
    weighted = cells.withColumn("n_points", F.col("n_points").cast("double")) \
        .repartition(1).sortWithinPartitions("weekday", "hour")
    points = VectorAssembler(inputCols=["weekday", "hour"], outputCol="point").transform(weighted)
    model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol, initMode="random",
                   featuresCol="point", weightCol="n_points").fit(points)
    found = sorted((float(v[0]), float(v[1])) for v in model.clusterCenters())
    return [Centre(i, wd, hr) for i, (wd, hr) in enumerate(found)]


def centre_membership(rows: DataFrame, centres: list[Centre], cells: DataFrame | None = None) -> DataFrame:
    """Per centre: its position and the number of rows nearest to it."""
    spark = rows.sparkSession
    cells = cell_counts(rows) if cells is None else cells
    assigned = assign_segments(cells, centres, "centre_id")
    counts = assigned.groupBy("centre_id").agg(F.sum("n_points").cast("bigint").alias("n_points"))
    return (
        centres_frame(spark, centres)
        .join(counts, "centre_id", "left")
        .select("centre_id", "weekday", "hour",
                F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"))
    )
