"""Clustering jobs over labelled four-element feature vectors.

A vector is usable when it is present, has exactly four elements and none is
null or NaN; a missing species does not make it unusable.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import nearest
from tessera.operators import kmeans, seeding
from tessera.operators.joins import broadcast_if_small
from tessera.operators.scaling import fit_scales
from tessera.session import RunFolder
from tessera.sources.vectors import DIMS, valid_vectors, validate_vectors
from tessera.tables import read_table

K = 3
MAX_ITER = 10
L2_SEED = 2
DIM_NAMES = [f"d{i}" for i in range(DIMS)]


def labeled_vectors_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every labelled vector; writes usable and rejected rows apart."""
    checked = validate_vectors(read_table(spark, folder, "labeled_vectors"))
    out = RunFolder(spark, "labeled_vectors_validate", folder)
    path = out.write(checked, "checked")
    checked = spark.read.parquet(path)
    out.write(checked.where(F.col("status") == "ok").drop("status"), "vectors")
    out.write(checked.where(F.col("status") != "ok").withColumnRenamed("status", "reason"), "quarantine")
    return checked


def species_scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """First two features of each usable vector with a known species."""
    ok = valid_vectors(read_table(spark, folder, "labeled_vectors")).where(F.col("species").isNotNull())
    return ok.select("vec_id", "species", F.col("features")[0].alias("x"), F.col("features")[1].alias("y"))


def _points(spark: SparkSession, folder: str) -> DataFrame:
    ok = valid_vectors(read_table(spark, folder, "labeled_vectors"))
    return ok.select(F.col("vec_id").alias("id"), "species", F.col("features").alias("x"))


def kmeans_l2_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of three given centres by squared Euclidean distance."""
    pts = _points(spark, folder)
    rows = seeding.smallest_ids(pts, K)
    cid, dist = nearest(F.col("x"), [list(r["x"]) for r in rows], "sq_l2")
    return pts.select(F.col("id").alias("vec_id"), cid.alias("cluster_id"), dist.alias("sq_distance"))


def _fit_l2(spark: SparkSession, folder: str) -> tuple[DataFrame, kmeans.KMeansResult]:
    pts = _points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    data = pts.select("id", array_to_vector("x").alias("v"))
    model = KMeans(k=K, seed=L2_SEED, maxIter=100, tol=0.0, featuresCol="v").fit(data)
    start = [list(map(float, c)) for c in model.clusterCenters()]
    return pts, settled(pts, start)


def settled(points: DataFrame, centres: list[list[float]]) -> kmeans.KMeansResult:
    """Euclidean k-means carried on from ``centres`` until no point changes its cluster.

    Means of large values differ in their last digits from pass to pass, so equal centres
    are no sign to wait for.  The summed distance must fall with every pass, which ends the rare
    case of a point that such digits move to and fro.
    """
    best = float("inf")
    while True:
        result = kmeans.fit(points, centres, max_iter=1, metric="sq_l2")
        cost = sum(row.total_distance for row in result.trace)
        if result.converged or not cost < best or not kmeans.any_row_moves(points, result):
            return result
        best, centres = cost, [list(c) for c in result.centres]


def kmeans_l2_species(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean k-means (k = 3) on raw usable vectors; writes the centres."""
    pts, result = _fit_l2(spark, folder)
    out = RunFolder(spark, "kmeans_l2_species", folder)
    out.write(kmeans.centres_frame(spark, result), "centres")
    path = out.write(kmeans.members(pts, result).select(F.col("id").alias("vec_id"), "cluster_id", "species"), "assignments")
    pts.unpersist()
    return spark.read.parquet(path)


def cluster_species_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and shares of true species within each Euclidean cluster."""
    assigned = kmeans_l2_species(spark, folder)
    counts = assigned.groupBy("cluster_id", "species").agg(F.count(F.lit(1)).alias("n"))
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return counts.join(sizes, "cluster_id").select(
        "cluster_id", "species", "n", (F.col("n") / F.col("size")).alias("share"))


def named_by_cluster(assigned: DataFrame) -> DataFrame:
    """``assigned`` (cluster_id, species and more) with the species that most labelled members of each cluster have.

    ``predicted`` is that species, the lower number of equally frequent ones, and ``agreement`` its share
    of the labelled members; both are null in a cluster without any.
    """
    votes = assigned.where("species is not null").groupBy("cluster_id", "species").agg(F.count(F.lit(1)).alias("n"))
    named = votes.groupBy("cluster_id").agg(
        F.max(F.struct("n", (-F.col("species").cast("long")).alias("lower"))).alias("most"), F.sum("n").alias("labelled"),
    ).select("cluster_id", (-F.col("most.lower")).cast("int").alias("predicted"), (F.col("most.n") / F.col("labelled")).alias("agreement"))
    return assigned.join(broadcast_if_small(named), "cluster_id", "left")


def name_unlabeled_specimens(spark: SparkSession, folder: str) -> DataFrame:
    """Species of every usable vector, known or not, as its Euclidean cluster suggests, and how far the cluster's labels agree."""
    return named_by_cluster(kmeans_l2_species(spark, folder)).select("vec_id", "cluster_id", "species", "predicted", "agreement")


def kmeans_l1_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Manhattan k-means (k = 3) on median-scaled four-element vectors."""
    ok = valid_vectors(read_table(spark, folder, "labeled_vectors"))
    wide = ok.select("vec_id", *[F.col("features")[i].alias(n) for i, n in enumerate(DIM_NAMES)]).persist(StorageLevel.MEMORY_AND_DISK)
    scales = fit_scales(wide, DIM_NAMES)
    pts = wide.select(F.col("vec_id").alias("id"), F.array(*[s.apply(F.col(s.feature)) for s in scales]).alias("x")).persist(StorageLevel.MEMORY_AND_DISK)
    start = [list(r["x"]) for r in seeding.smallest_ids(pts, K)]
    result = kmeans.fit(pts, start, MAX_ITER)
    report = kmeans.report(spark, pts, result).persist(StorageLevel.MEMORY_AND_DISK)
    report.count()
    pts.unpersist()
    wide.unpersist()
    return report
