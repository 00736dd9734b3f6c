"""K-means segmentation, its quality for different numbers of segments, and segment profiles.

Equal points share a segment, so they are counted first: every later step works on distinct points
with their number. What the driver holds is a centre and a few sums per segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.models.features import assemble_features
from quarry.session import scratch_path


@dataclass
class Segments:
    """Centres of a segmentation, with the number of rows and the summed squared distance of each."""

    centres: list[tuple[float, ...]]
    rows: list[int]
    costs: list[float]


def _distances(cols: Sequence[str], centres: Sequence[tuple[float, ...]]) -> list[Column]:
    """Squared distance of a row to each centre."""
    return [sum(((F.col(c) - F.lit(float(x))) * (F.col(c) - F.lit(float(x))) for c, x in zip(cols, centre)), F.lit(0.0)) for centre in centres]


def _nearest(cols: Sequence[str], centres: Sequence[tuple[float, ...]]) -> Column:
    """The nearest centre's ``distance`` and ``segment``; the first of equally near ones."""
    return F.array_min(F.array(*[F.struct(d.alias("distance"), F.lit(i).alias("segment")) for i, d in enumerate(_distances(cols, centres))]))


def _usable(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))


def distinct_points(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct points of the rows with non-NULL ``cols``, each with its number of rows as ``weight``.

    They are written below the session's checkpoint root: the many passes over them then start from
    files, in as many tasks as their size needs.
    """
    points = _usable(df, cols).groupBy(*[F.col(c).cast("double").alias(c) for c in cols]).agg(F.count(F.lit(1)).alias("weight"))
    path = scratch_path(df.sparkSession, "points")
    points.write.parquet(path)
    return df.sparkSession.read.schema(points.schema).parquet(path)


def fit_segments(points: DataFrame, cols: Sequence[str], k: int, seed: int = 1) -> Segments:
    """Divide weighted ``points`` into ``k`` segments around their means (fewer if there are fewer points).

    After the library's k-means, centres move to the mean of their points until no point changes its
    segment; an empty segment restarts at the point farthest from all centres. Rounding could let a point
    between two centres change sides forever, so the search also ends when the total distance stops falling.
    """
    if points.isEmpty():
        return Segments([], [], [])
    model = KMeans(k=k, seed=seed, featuresCol="features", weightCol="weight").fit(assemble_features(points, cols))
    before, centres, least = None, [tuple(map(float, c)) for c in model.clusterCenters()], float("inf")
    while True:
        near = _nearest(cols, centres)
        moved = F.lit(True) if before is None else near["segment"] != _nearest(cols, before)["segment"]
        found = points.select("*", near["segment"].alias("segment"), near["distance"].alias("distance"), moved.alias("moved")).groupBy("segment").agg(
            F.sum("weight").alias("rows"), F.sum(F.col("weight") * F.col("distance")).alias("cost"), F.bool_or("moved").alias("moved"),
            F.max(F.struct("distance", *cols)).alias("farthest"), *[(F.sum(F.col("weight") * F.col(c)) / F.sum("weight")).alias(c) for c in cols]
        ).orderBy("segment").collect()
        cost, farthest = sum(r["cost"] for r in found), max(r["farthest"] for r in found)
        missing = len(found) < k and farthest[0] > 0
        if not missing and (cost >= least or not any(r["moved"] for r in found)):
            kept = [centres[r["segment"]] for r in found]
            return Segments(kept, [r["rows"] for r in found], [r["cost"] for r in found])
        before = centres if len(found) == len(centres) and not missing else None
        centres = [tuple(r[c] for c in cols) for r in found] + [tuple(farthest[1:])] * missing
        least = float("inf") if missing else cost


def silhouette(points: DataFrame, cols: Sequence[str], segments: Segments) -> float:
    """Mean silhouette over squared distances of all rows, from the sums per segment.

    The mean squared distance from a point to the points of a segment is its squared distance to the
    centre plus the segment's own mean squared distance to it, so no two points are compared.
    """
    to = [d + F.lit(cost / n) for d, cost, n in zip(_distances(cols, segments.centres), segments.costs, segments.rows)]
    own = F.col("segment")
    inside = F.coalesce(*[F.when(own == i, d * F.lit(n / (n - 1)) if n > 1 else F.lit(None)) for i, (d, n) in enumerate(zip(to, segments.rows))])
    outside = F.array_min(F.array(*[F.when(own != i, d) for i, d in enumerate(to)]))
    value = F.coalesce((outside - inside) / F.nullif(F.greatest(inside, outside), F.lit(0.0)), F.lit(0.0))
    placed = points.withColumn("segment", _nearest(cols, segments.centres)["segment"])
    return placed.agg(F.sum(F.col("weight") * value) / F.sum("weight")).first()[0]


def in_segments(df: DataFrame, cols: Sequence[str], segments: Segments, segment: str = "segment") -> DataFrame:
    """Rows with non-NULL ``cols`` and the number of their nearest segment."""
    number = _nearest(cols, segments.centres)["segment"] if segments.centres else F.lit(None).cast("int")
    return _usable(df, cols).withColumn(segment, number)


def kmeans_segments(df: DataFrame, cols: Sequence[str], k: int = 5, seed: int = 1, segment: str = "segment") -> DataFrame:
    """Assign each row with non-NULL ``cols`` to one of ``k`` segments (features unscaled).

    Each centre is the mean of its points and each point is nearest to its own centre.
    """
    points = distinct_points(df, cols).persist()
    try:
        return in_segments(df, cols, fit_segments(points, cols, k, seed), segment)
    finally:
        points.unpersist()


def compare_segmentations(df: DataFrame, cols: Sequence[str], ks: Iterable[int], seed: int = 1) -> tuple[DataFrame, Segments | None]:
    """Rows, cost and silhouette for each number of segments in ``ks``, and the best segmentation.

    The best has the largest silhouette, then the fewest segments. Numbers above that of distinct
    points are left out.
    """
    points = distinct_points(df, cols).persist()
    try:
        distinct, found = points.count(), []
        for k in sorted(ks):
            if k <= distinct:
                segments = fit_segments(points, cols, k, seed)
                found.append((k, sum(segments.rows), sum(segments.costs), silhouette(points, cols, segments), segments))
    finally:
        points.unpersist()
    best = max(found, key=lambda row: (row[3], -row[0]), default=None)
    report = df.sparkSession.createDataFrame([(*row[:4], row is best) for row in found], "k int, rows long, cost double, silhouette double, best boolean")
    return report, best and best[4]


def segment_profile(df: DataFrame, segment: str, stats: dict[str, str]) -> DataFrame:
    """Size of each segment and, per column, its mean and sample deviation.

    ``stats`` maps an output suffix to an input column: {'score': 'spending_score'} gives
    mean_score and sd_score.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.avg(c).alias(f"mean_{s}") for s, c in stats.items()]
    aggs += [F.stddev_samp(c).alias(f"sd_{s}") for s, c in stats.items()]
    return df.groupBy(segment).agg(*aggs).orderBy(segment)
