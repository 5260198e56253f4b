"""Clustering jobs over measurement records.

Usable records are deduplicated by ``measure_id`` and must have height and
weight that are neither null nor NaN.  Features are scaled about their exact
median by the mean absolute deviation; clustering uses Manhattan distance
with mean updates, starting from the three smallest ids unless a job says
otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import text_key
from tessera.functions.vectors import distance_to_chosen, min_distance, nearest
from tessera.operators import kmeans, seeding
from tessera.operators.joins import join_null_safe
from tessera.operators.scaling import FeatureScale, approx_centres, fit_scales, mean_abs_about
from tessera.operators.stats import median_abs_profile, to_long_form
from tessera.session import RunFolder, job_dir
from tessera.sources import cluster_store, measure_csv
from tessera.sources.measurements import FEATURES, breed_key, rejected_measurements, valid_measurements
from tessera.plans.ingest import measurement_merge
from tessera.tables import read_table

K = 3
MAX_ITER = 10
SEED = 1
PICK_SEED = 7


@dataclass
class ScaledRecords:
    valid: DataFrame
    scales: list[FeatureScale]
    points: DataFrame

    def release(self) -> None:
        self.points.unpersist()
        self.valid.unpersist()


def scaled_records(spark: SparkSession, folder: str) -> ScaledRecords:
    """Usable records with their scaled [height, weight] vector ``x``.

    The usable rows are persisted: scaling reads them a few times and
    clustering once per iteration.
    """
    valid = valid_measurements(read_table(spark, folder, "measurements")).persist(StorageLevel.MEMORY_AND_DISK)
    scales = fit_scales(valid, FEATURES)
    points = valid.select(
        F.col("measure_id").alias("id"), "breed",
        F.array(*[s.apply(F.col(s.feature)) for s in scales]).alias("x"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    return ScaledRecords(valid, scales, points)


def _first_ids(points: DataFrame, k: int) -> tuple[list[int], list[list[float]]]:
    rows = seeding.smallest_ids(points, k)
    if len(rows) < k:
        raise ValueError(f"need at least {k} usable records, found {len(rows)}")
    return [r["id"] for r in rows], [list(r["x"]) for r in rows]


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature vector [height, weight] per usable record, unscaled."""
    valid = valid_measurements(read_table(spark, folder, "measurements"))
    return valid.select("measure_id", "breed", F.array("height", "weight").alias("features"))


def _profile(spark: SparkSession, folder: str) -> DataFrame:
    valid = valid_measurements(read_table(spark, folder, "measurements"))
    return median_abs_profile(to_long_form(valid, FEATURES, []), ["feature"])


def column_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of height and of weight over usable records."""
    return _profile(spark, folder).select("feature", F.col("n").cast("long"), "median")


def mean_abs_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and mean absolute deviation about it, per feature."""
    return _profile(spark, folder).select("feature", "median", "mad")


def robust_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable record scaled to (x - median) / mean absolute deviation."""
    valid = valid_measurements(read_table(spark, folder, "measurements"))
    scales = fit_scales(valid, FEATURES)
    return valid.select("measure_id", *[s.apply(F.col(s.feature)).alias("scaled_" + s.feature) for s in scales])


def robust_standardize_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Robust scaling with a one-pass approximate median for very large tables.

    The centre is ``percentile_approx`` (a column value whose rank is within
    1e-5 N of the middle); the deviation about it is exact.
    """
    valid = valid_measurements(read_table(spark, folder, "measurements")).persist(StorageLevel.MEMORY_AND_DISK)
    centres = approx_centres(valid, FEATURES)
    mads = mean_abs_about(valid, centres)
    cols = []
    for f in FEATURES:
        s = FeatureScale(f, 0, centres[f], mads[f])
        cols.append(s.apply(F.col(f)).alias("scaled_" + f))
    return valid.select("measure_id", *cols, *[F.lit(centres[f]).alias("center_" + f) for f in FEATURES])


def _given_centres(rec: ScaledRecords, k: int = K) -> list[list[float]]:
    return _first_ids(rec.points, k)[1]


def center_distances(spark: SparkSession, folder: str) -> DataFrame:
    """L1 distance from every scaled record to each of three given centres."""
    rec = scaled_records(spark, folder)
    centres = _given_centres(rec)
    return rec.points.select(F.col("id").alias("measure_id"), F.inline(kmeans.distances_to_all(rec.points, centres)))


def assign_nearest_center(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of three given centres by L1 distance, ties to the lowest id."""
    rec = scaled_records(spark, folder)
    centres = _given_centres(rec)
    cid, dist = nearest(F.col("x"), centres)
    return rec.points.select(F.col("id").alias("measure_id"), cid.alias("cluster_id"), dist.alias("distance"))


def nearest_center_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from each unchosen record to the closest of two chosen ones."""
    rec = scaled_records(spark, folder)
    ids, centres = _first_ids(rec.points, 2)
    return rec.points.where(~F.col("id").isin(ids)).select(
        F.col("id").alias("measure_id"), min_distance(F.col("x"), centres).alias("distance"))


def _centres_rows(centres: list[list[float]], sizes: list[int], previous: list[list[float]]) -> list[tuple]:
    return [(j, sizes[j], c, c != previous[j]) for j, c in enumerate(centres)]


def update_centers(spark: SparkSession, folder: str) -> DataFrame:
    """One update from the three given centres: member means, rounded to 9 decimals."""
    rec = scaled_records(spark, folder)
    centres = _given_centres(rec)
    new, sizes = kmeans.update_step(rec.points, centres)
    schema = "cluster_id int, size bigint, center array<double>, moved boolean"
    return spark.createDataFrame(_centres_rows(new, sizes, centres), schema)


def centers_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Whether one update leaves the three given centres unchanged as a set."""
    rec = scaled_records(spark, folder)
    centres = _given_centres(rec)
    new, _ = kmeans.update_step(rec.points, centres)
    changed = sum(1 for a, b in zip(new, centres) if a != b)
    return spark.createDataFrame([(kmeans.same_multiset(new, centres), changed)], "converged boolean, changed int")


def sample_initial_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded choice of three distinct records as random starting centres."""
    rec = scaled_records(spark, folder)
    rows = seeding.random_start(rec.points, K, SEED)
    return spark.createDataFrame([(j, r["id"], list(r["x"])) for j, r in enumerate(rows)],
                                 "cluster_id int, measure_id bigint, center array<double>")


def seed_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the total nearest-centre distance for each candidate record."""
    rec = scaled_records(spark, folder)
    ids, centres = _first_ids(rec.points, 1)
    return seeding.seed_shares(rec.points, centres, ids).withColumnRenamed("id", "measure_id")


def weighted_sample(spark: SparkSession, folder: str) -> DataFrame:
    """One record per breed drawn with probability proportional to its weight."""
    valid = valid_measurements(read_table(spark, folder, "measurements"))
    picked = seeding.weighted_pick_per_group(
        valid, breed_key(F.col("breed")), F.col("weight"),
        text_key(F.lit(PICK_SEED), F.col("measure_id")), "measure_id")
    return picked.select(F.col("group").alias("breed_key"), "measure_id", "weight")


def _kmeanspp_seeds(rec: ScaledRecords, k: int = K, seed: int = SEED) -> list[dict]:
    return seeding.kmeanspp(rec.points, k, seed)


def kmeanspp_init(spark: SparkSession, folder: str) -> DataFrame:
    """Three k-means++ starting centres drawn with weight D, seed 1."""
    rec = scaled_records(spark, folder)
    seeds = _kmeanspp_seeds(rec)
    return spark.createDataFrame([(j, s["id"], s["x"], s["w"]) for j, s in enumerate(seeds)],
                                 "cluster_id int, measure_id bigint, center array<double>, weight double")


def _run_l1(spark: SparkSession, folder: str, job: str, start: str = "first", k: int = K, max_iter: int = MAX_ITER,
            seed: int = SEED) -> tuple[ScaledRecords, kmeans.KMeansResult]:
    rec = scaled_records(spark, folder)
    if start == "first":
        initial = _given_centres(rec, k)
    else:
        initial = [s["x"] for s in _kmeanspp_seeds(rec, k, seed)]
    result = kmeans.fit(rec.points, initial, max_iter)
    return rec, result


def _write_outputs(spark: SparkSession, folder: str, job: str, rec: ScaledRecords, result: kmeans.KMeansResult) -> DataFrame:
    out = RunFolder(spark, job, folder)
    out.write(rejected_measurements(read_table(spark, folder, "measurements")), "quarantine")
    mem = kmeans.members(rec.points, result).select(
        F.col("id").alias("measure_id"), "breed", "cluster_id",
        F.col("x")[0].alias("scaled_height"), F.col("x")[1].alias("scaled_weight"), "distance")
    path = out.write(mem, "assignments")
    out.write(kmeans.centres_frame(spark, result), "centres")
    cluster_store.save(spark, clustering_dir(spark, folder), rec.scales, result.centres)
    rec.release()
    return spark.read.parquet(path)


def clustering_dir(spark: SparkSession, folder: str) -> str:
    """Where the Manhattan k-means models of a folder's measurements are saved."""
    return job_dir(spark, "models/clusters", folder)


def _report_from_members(spark: SparkSession, members: DataFrame, result: kmeans.KMeansResult) -> DataFrame:
    dist = members.groupBy("cluster_id").agg(F.sum("distance").alias("total_distance"))
    return (
        kmeans.centres_frame(spark, result).join(dist, "cluster_id", "left")
        .select("cluster_id", "size", "center",
                F.coalesce("total_distance", F.lit(0.0)).alias("total_distance"),
                F.lit(result.iterations).cast("int").alias("iterations"),
                F.lit(result.converged).alias("converged"))
    )


def kmeans_l1_measurements(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER) -> DataFrame:
    """Manhattan k-means on scaled height and weight; one row per cluster.

    Writes the rejected records, the per-record assignments and the final
    centres to a fresh run folder, and saves scales and centres as the current model.
    """
    rec, result = _run_l1(spark, folder, "kmeans_l1_measurements", k=k, max_iter=max_iter)
    members = _write_outputs(spark, folder, "kmeans_l1_measurements", rec, result)
    return _report_from_members(spark, members, result)


def cluster_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Final centres of the Manhattan k-means run, one row per cluster and dimension.

    Dimension 0 is scaled height, 1 scaled weight.
    """
    _, result = _run_l1(spark, folder, "cluster_centers")
    return kmeans.centres_frame(spark, result).select(
        "cluster_id", F.posexplode("center").alias("dim", "value")).select(
        "cluster_id", F.col("dim").cast("int"), "value")


def kmeans_l1_members(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER) -> DataFrame:
    """Per-record cluster, scaled features and distance to the returned centre."""
    rec, result = _run_l1(spark, folder, "kmeans_l1_members", k=k, max_iter=max_iter)
    return kmeans.members(rec.points, result).select(
        F.col("id").alias("measure_id"), "cluster_id",
        F.col("x")[0].alias("scaled_height"), F.col("x")[1].alias("scaled_weight"), "distance")


def kmeanspp_l1_measurements(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED) -> DataFrame:
    """Manhattan k-means seeded by k-means++ draws weighted by distance."""
    rec, result = _run_l1(spark, folder, "kmeanspp_l1_measurements", "pp", k, max_iter, seed)
    return kmeans.report(spark, rec.points, result)


def seeding_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How the k-means run seeded from the smallest ids and the k-means++ run agree.

    One row per (first_ids_cluster, kmeanspp_cluster) pair that occurs, with
    the number of records assigned to both in the runs' last assignments.
    Cluster numbers are arbitrary between runs, so a stable clustering shows
    as one dominant pair per cluster.  Both assignments are computed in one
    pass over the points.
    """
    rec = scaled_records(spark, folder)
    first = kmeans.fit(rec.points, _given_centres(rec), MAX_ITER)
    pp = kmeans.fit(rec.points, [s["x"] for s in _kmeanspp_seeds(rec)], MAX_ITER)
    a, _ = nearest(F.col("x"), first.used)
    b, _ = nearest(F.col("x"), pp.used)
    return rec.points.groupBy(a.alias("first_ids_cluster"), b.alias("kmeanspp_cluster")).agg(
        F.count(F.lit(1)).alias("n"))


def cluster_measure_files(spark: SparkSession, folder: str, k: int = K, start: str = "random", max_iter: int = MAX_ITER,
                          files: list[str] | None = None, seed: int = 1) -> DataFrame:
    """The cluster of every measurement record, those of raw CSV files included.

    Files are parsed and merged first, with their bad lines in quarantine;
    ``files`` limits the records to those of some CSV files.  ``start`` is ``random``,
    ``first`` (smallest keys) or ``kmeans++``.  Records without finite height and weight
    go to a quarantine table, final centres with their sizes to another.
    """
    starts = {"random": lambda p: [r["x"] for r in seeding.random_start(p, k, seed)], "first": lambda p: [r["x"] for r in seeding.smallest_ids(p, k)],
              "kmeans++": lambda p: [r["x"] for r in seeding.kmeanspp(p, k, seed)]}
    merged = measurement_merge(spark, folder)
    if files is not None:
        merged = merged.where((F.col("source") == "csv") & F.regexp_replace("record_key", "#[0-9]+$", "").isin(files))
    finite = F.lit(True)
    for name in ("height", "weight"):
        finite &= F.coalesce(F.abs(name) < float("inf"), F.lit(False))
    out = RunFolder(spark, "cluster_measure_files", folder)
    out.write(merged.where(~finite), "quarantine")
    valid = merged.where(finite).persist(StorageLevel.MEMORY_AND_DISK)
    if valid.limit(k).count() < k:
        raise ValueError(f"{k} clusters need at least as many records")
    scales = fit_scales(valid, ["height", "weight"])
    points = valid.select(F.col("record_key").alias("id"), "breed", F.array(*[s.apply(F.col(s.feature)) for s in scales]).alias("x")).persist(StorageLevel.MEMORY_AND_DISK)
    chosen = [list(x) for x in starts[start](points)]
    result = kmeans.fit(points, chosen, max_iter)
    centres = spark.createDataFrame([(i, c, n) for i, (c, n) in enumerate(zip(map(list, result.centres), result.sizes, strict=True))], "cluster_id int, center array<double>, size long")
    out.write(centres, "centres")
    path = out.write(kmeans.members(points, result).select(F.col("id").alias("record_key"), "breed", "cluster_id", "distance"), "members")
    points.unpersist()
    valid.unpersist()
    return spark.read.parquet(path)


def label_new_measurements(spark: SparkSession, folder: str, files: list[str] | None = None) -> DataFrame:
    """The cluster of every good line of newly arrived CSV files, by the saved Manhattan k-means model.

    Lines are scaled by the median and deviation of the records that the model was fitted on,
    never by their own, so a line's label doesn't depend on the files it arrives with.
    ``files`` limits the job to some files.  Bad lines go to a quarantine table with the
    reason.  Without a saved model, one is fitted on the measurements first.
    """
    model = cluster_store.load(spark, clustering_dir(spark, folder))
    if model is None:
        kmeans_l1_measurements(spark, folder)
        model = cluster_store.load(spark, clustering_dir(spark, folder))
    lines = read_table(spark, folder, "measure_csv")
    parsed = measure_csv.parse(lines if files is None else lines.where(F.col("file").isin(files)))
    out = RunFolder(spark, "label_new_measurements", folder)
    out.write(parsed.where("status <> 'ok'").select("file", "line_no", "line", F.col("status").alias("reason")), "quarantine")
    labelled = model.label(parsed.where("status = 'ok'")).withColumn("model", F.lit(model.version))
    path = out.write(labelled.select("file", "line_no", "breed", "scaled_height", "scaled_weight", "cluster_id", "distance", "model"), "labels")
    return spark.read.parquet(path).drop("model")


def kmeans_trace(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER) -> DataFrame:
    """Per-iteration centres used, cluster sizes and distance totals."""
    _, result = _run_l1(spark, folder, "kmeans_trace", k=k, max_iter=max_iter)
    return kmeans.trace_frame(spark, result)


def kmeans_k_sweep(spark: SparkSession, folder: str, ks: range = range(2, 9)) -> DataFrame:
    """Cost of Manhattan k-means for each k; all k advance in the same scans."""
    rec = scaled_records(spark, folder)
    starts = seeding.smallest_ids(rec.points, max(ks))
    if len(starts) < max(ks):
        raise ValueError(f"need at least {max(ks)} usable records")
    initial = {k: [list(r["x"]) for r in starts[:k]] for k in ks}
    results = kmeans.fit_many(rec.points, initial, MAX_ITER)
    x = F.col("x")
    structs = []
    for k in ks:
        res = results[k]
        cid, _ = nearest(x, res.used)
        structs.append(F.struct(F.lit(k).alias("k"), distance_to_chosen(x, res.centres, cid).alias("d")))
    totals = rec.points.select(F.inline(F.array(*structs))).groupBy("k").agg(F.sum("d").alias("total_distance"))
    meta = spark.createDataFrame(
        [(k, results[k].iterations, results[k].converged, sum(1 for s in results[k].sizes if s == 0)) for k in ks],
        "k int, iterations int, converged boolean, empty_clusters int")
    return meta.join(totals, "k").select("k", "total_distance", "iterations", "converged", "empty_clusters")


def breed_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and mean absolute deviation of height and weight per breed."""
    valid = valid_measurements(read_table(spark, folder, "measurements")).withColumn("breed_key", breed_key(F.col("breed")))
    prof = median_abs_profile(to_long_form(valid, FEATURES, ["breed_key"]), ["breed_key", "feature"])
    h = prof.where(F.col("feature") == "height").select("breed_key", "n", F.col("median").alias("median_height"), F.col("mad").alias("mad_height"))
    w = prof.where(F.col("feature") == "weight").select("breed_key", F.col("median").alias("median_weight"), F.col("mad").alias("mad_weight"))
    return join_null_safe(h, w, ["breed_key"]).select(
        "breed_key", F.col("n").cast("long"), "median_height", "median_weight", "mad_height", "mad_weight")


def cluster_breed_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Breed counts and shares within each Manhattan k-means cluster."""
    rec, result = _run_l1(spark, folder, "cluster_breed_mix")
    mem = kmeans.members(rec.points, result)
    counts = mem.groupBy("cluster_id", breed_key(F.col("breed")).alias("breed_key")).agg(F.count(F.lit(1)).alias("n"))
    sizes = spark.createDataFrame([(j, s) for j, s in enumerate(result.sizes)], "cluster_id int, size bigint")
    return counts.join(F.broadcast(sizes), "cluster_id").select(
        "cluster_id", "breed_key", "n", (F.col("n") / F.col("size")).alias("share"))
