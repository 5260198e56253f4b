"""Session construction and the shared working folder of a job."""

from __future__ import annotations

import gc
import hashlib
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.tessera.work.dir"


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC time.

    On a cluster, pass the master URL of the cluster and a shuffle partition
    count (by default the launcher's or Spark's own) sized so that one shuffle partition fits in executor memory
    (roughly input bytes / 128 MB); adaptive execution then coalesces small
    partitions and splits skewed ones at run time.  ``conf`` adds settings
    that must be fixed at start-up, such as ``spark.checkpoint.dir``.  With
    ``master=None`` the master is left to the launcher (``spark-submit``).
    """
    builder = SparkSession.builder
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a fresh folder is
    made and registered as the session's checkpoint folder.  On a cluster an
    unset folder is an error: a machine-local folder would not survive the
    loss of the machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    made = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    sc.setCheckpointDir(made)
    return sc.getCheckpointDir().rstrip("/")


def free_finished(spark: SparkSession) -> None:
    """Let Spark delete the files of shuffles and checkpoints that no DataFrame needs any more.

    Spark deletes them once the driver's JVM has collected their handles, which in a large heap
    can be long after they have filled the executors' disks.  A job of many steps calls this between them.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def work_dir(spark: SparkSession) -> str:
    """Root folder for the tables jobs write (quarantine, models, state).

    ``spark.tessera.work.dir`` wins when set; otherwise a ``tessera`` folder inside
    the configured ``spark.checkpoint.dir``.  The configured value is used
    rather than the context's checkpoint folder, which Spark suffixes with a
    per-application id, so that saved models, answers and ingest progress
    are found again by the next application.
    """
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        checkpoint_dir(spark)
        return base.rstrip("/") + "/tessera"
    return checkpoint_dir(spark) + "/tessera"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, the same whatever folder the application runs in.

    A path without a scheme is completed by the session's default file system.
    """
    if "://" in path:
        return path.rstrip("/")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString().rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job over one input folder.

    The input folder's path is hashed into the name so that runs over
    different inputs never read each other's state, while a rerun over the
    same input finds what the previous run wrote.
    """
    tag = hashlib.md5(qualified(spark, source).encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{tag}"


class RunFolder:
    """A fresh folder for the tables one run of a job writes.

    Each run gets its own folder under the job folder, so a run never
    overwrites or deletes what an earlier run wrote.
    """

    def __init__(self, spark: SparkSession, job: str, source: str):
        import time
        import uuid

        self.root = job_dir(spark, job, source)
        self.path = f"{self.root}/runs/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df, name: str) -> str:
        path = self.table(name)
        df.write.mode("errorifexists").parquet(path)
        return path
