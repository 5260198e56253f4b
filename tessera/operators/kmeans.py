"""Lloyd-style k-means with a Manhattan (or squared Euclidean) assignment.

Points are a DataFrame with a ``x array<double>`` column.  One pass over the
points per iteration assigns every point to its nearest centre (centres are
literals), and a ``groupBy(run, cluster_id)`` with map-side partial
aggregation returns per-cluster counts, distance sums and coordinate sums;
only k x d numbers per run reach the driver.  Several independent runs (for
example one per k of a sweep) advance in the same pass.

Semantics:

* the new centre of a cluster is the mean of its members rounded to 9
  decimals; an empty cluster keeps its centre;
* the loop stops when the new centres equal the old ones as a multiset, or
  after ``max_iter`` assignments;
* the result holds the last assignment's centres (``used``) and the updated
  ones (``centres``), and the per-iteration trace.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.vectors import METRICS, distance_to_chosen, nearest, nearest_struct

DECIMALS = 9

Centres = list[list[float]]


@dataclass
class TraceRow:
    iteration: int
    cluster_id: int
    center: list[float]
    size: int
    total_distance: float
    converged: bool


@dataclass
class KMeansResult:
    centres: Centres
    used: Centres
    sizes: list[int]
    iterations: int
    converged: bool
    metric: str
    trace: list[TraceRow] = field(default_factory=list)

    @property
    def k(self) -> int:
        return len(self.centres)


def _assign_pass(points: DataFrame, runs: dict[Hashable, Centres], keys: list, metric: str, dims: int) -> dict:
    x = F.col("x")
    structs = [F.struct(F.lit(idx).alias("run"), nearest_struct(x, runs[key], metric).alias("best"))
               for idx, key in enumerate(keys)]
    exploded = points.select("x", F.inline(F.array(*structs))).select(
        "x", "run", F.col("best.j").cast("int").alias("cluster_id"), F.col("best.d").alias("distance"))
    aggs = [F.count(F.lit(1)).alias("size"), F.sum("distance").alias("total_distance")]
    aggs += [F.avg(x[i]).alias(f"m{i}") for i in range(dims)]
    rows = exploded.groupBy("run", "cluster_id").agg(*aggs).collect()
    out: dict = {}
    for r in rows:
        out[(keys[r["run"]], r["cluster_id"])] = r
    return out


def _multiset(centres: Centres) -> list[tuple]:
    return sorted(tuple(c) for c in centres)


def fit_many(points: DataFrame, initial: dict[Hashable, Sequence[Sequence[float]]], max_iter: int = 10,
             metric: str = "l1", decimals: int = DECIMALS) -> dict[Hashable, KMeansResult]:
    """Run one k-means per entry of ``initial`` over the same points.

    ``points`` should be persisted by the caller: it is scanned once per
    iteration.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    dims = len(next(iter(initial.values()))[0])
    state = {k: [list(map(float, c)) for c in v] for k, v in initial.items()}
    results: dict[Hashable, KMeansResult] = {}
    traces: dict[Hashable, list[TraceRow]] = {k: [] for k in initial}
    active = list(initial)
    for it in range(1, max_iter + 1):
        stats = _assign_pass(points, state, active, metric, dims)
        still = []
        for key in active:
            used = state[key]
            new: Centres = []
            sizes = []
            for j, c in enumerate(used):
                r = stats.get((key, j))
                if r is None or r["size"] == 0:
                    new.append(list(c))
                    sizes.append(0)
                    traces[key].append(TraceRow(it, j, list(c), 0, 0.0, False))
                else:
                    new.append([round(float(r[f"m{i}"]), decimals) for i in range(dims)])
                    sizes.append(int(r["size"]))
                    traces[key].append(TraceRow(it, j, list(c), int(r["size"]), float(r["total_distance"]), False))
            conv = _multiset(new) == _multiset(used)
            for row in traces[key][-len(used):]:
                row.converged = conv
            if conv or it == max_iter:
                results[key] = KMeansResult(new, used, sizes, it, conv, metric, traces[key])
            else:
                state[key] = new
                still.append(key)
        active = still
        if not active:
            break
    return results


def fit(points: DataFrame, initial: Sequence[Sequence[float]], max_iter: int = 10, metric: str = "l1") -> KMeansResult:
    return fit_many(points, {0: initial}, max_iter, metric)[0]


def members(points: DataFrame, result: KMeansResult) -> DataFrame:
    """Per-point cluster of the last assignment and distance to its returned centre."""
    cid, _ = nearest(F.col("x"), result.used, result.metric)
    with_id = points.withColumn("cluster_id", cid)
    return with_id.withColumn(
        "distance", distance_to_chosen(F.col("x"), result.centres, F.col("cluster_id"), result.metric))


def centres_frame(spark: SparkSession, result: KMeansResult) -> DataFrame:
    rows = [(j, [float(v) for v in c], int(result.sizes[j])) for j, c in enumerate(result.centres)]
    schema = T.StructType([
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
        T.StructField("size", T.LongType()),
    ])
    return spark.createDataFrame(rows, schema)


def report(spark: SparkSession, points: DataFrame, result: KMeansResult) -> DataFrame:
    """One row per cluster: size, centre, total distance, iterations, converged."""
    dist = members(points, result).groupBy("cluster_id").agg(F.sum("distance").alias("total_distance"))
    return (
        centres_frame(spark, result)
        .join(dist, "cluster_id", "left")
        .select(
            "cluster_id", "size", "center",
            F.coalesce(F.col("total_distance"), F.lit(0.0)).alias("total_distance"),
            F.lit(result.iterations).cast("int").alias("iterations"),
            F.lit(result.converged).alias("converged"),
        )
    )


def trace_frame(spark: SparkSession, result: KMeansResult) -> DataFrame:
    schema = T.StructType([
        T.StructField("iteration", T.IntegerType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
        T.StructField("size", T.LongType()),
        T.StructField("total_distance", T.DoubleType()),
        T.StructField("converged", T.BooleanType()),
    ])
    rows = [(t.iteration, t.cluster_id, t.center, t.size, t.total_distance, t.converged) for t in result.trace]
    return spark.createDataFrame(rows, schema)


def update_step(points: DataFrame, centres: Centres, metric: str = "l1", decimals: int = DECIMALS) -> tuple[Centres, list[int]]:
    """One assignment and update: new centres (rounded) and sizes."""
    stats = _assign_pass(points, {0: centres}, [0], metric, len(centres[0]))
    new, sizes = [], []
    for j, c in enumerate(centres):
        r = stats.get((0, j))
        if r is None:
            new.append(list(c))
            sizes.append(0)
        else:
            new.append([round(float(r[f"m{i}"]), decimals) for i in range(len(c))])
            sizes.append(int(r["size"]))
    return new, sizes


def same_multiset(a: Centres, b: Centres) -> bool:
    return _multiset(a) == _multiset(b)


def any_row_moves(points: DataFrame, result: KMeansResult) -> bool:
    """Whether the updated centres put any point into another cluster than the last assignment did."""
    before, _ = nearest(F.col("x"), result.used, result.metric)
    after, _ = nearest(F.col("x"), result.centres, result.metric)
    return not points.where(before != after).isEmpty()


def assign(points: DataFrame, centres: Centres, metric: str = "l1") -> DataFrame:
    cid, dist = nearest(F.col("x"), centres, metric)
    return points.withColumn("cluster_id", cid).withColumn("distance", dist)


def distances_to_all(points: DataFrame, centres: Centres, metric: str = "l1") -> Column:
    """Array of (cluster_id, distance) structs, one per centre, for ``inline``."""
    dist = METRICS[metric]
    return F.array(*[F.struct(F.lit(j).alias("cluster_id"), dist(F.col("x"), c).alias("distance")) for j, c in enumerate(centres)])
