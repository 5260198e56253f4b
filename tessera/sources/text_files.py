"""Raw text files (verse files, measurement CSV files) as numbered lines.

``read_lines`` gives the (file, line_no, line) rows the parsing and cleaning
jobs take.  A large file is read in many splits at once: lines are counted per
split, and the counts of a file's earlier splits say where the next one starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small


#: Byte-order mark, and the names of files that are decompressed while they are read.
MARK = "\ufeff"
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def read_lines(spark: SparkSession, path: str, name_from: str | None = None) -> DataFrame:
    """(file, line_no, line) for every line of the files under ``path``, numbered from 0.

    ``file`` is the path relative to ``name_from`` when given, else the full
    path.  Lines end at line feeds, so a trailing CR stays on its line; a final
    line feed starts no further line, and an empty file has none.

    Spark leaves out a byte-order mark at the start of a file.  It is put back where an uncompressed
    file is three bytes larger than its lines, so that the first line is as written.
    """
    split = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    rows = spark.read.text(path, lineSep="\n").select(split.alias("split"), F.monotonically_increasing_id().alias("row"),
                                                       F.col("value").alias("line"), F.col("_metadata.file_size").alias("size"))
    counts = rows.groupBy("split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"), F.max("size").alias("size"),
                                       F.sum(F.octet_length("line") + 1).alias("bytes"))
    earlier = Window.partitionBy("split.file").orderBy("split.start").rowsBetween(Window.unboundedPreceding, -1)  # one row per split
    left_out = F.col("size") - F.sum("bytes").over(Window.partitionBy("split.file"))  # one less without a final line feed
    marked = left_out.isin(len(MARK.encode()), len(MARK.encode()) - 1) & ~F.col("split.file").rlike(COMPRESSED)
    offsets = counts.select("split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), marked.alias("marked"))
    line_no = (F.col("row") + F.col("shift")).cast("int")
    line = F.when(F.col("marked") & (line_no == 0), F.concat(F.lit(MARK), "line")).otherwise(F.col("line"))
    lines = rows.join(broadcast_if_small(offsets), "split").select("split.file", line_no.alias("line_no"), line.alias("line"))
    if name_from:
        prefix = name_from.rstrip("/") + "/"
        local = F.regexp_replace(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), r"^file:(//)?", "")
        lines = lines.withColumn("file", F.regexp_replace(local, "^" + _quote(prefix.removeprefix("file:")), ""))
    return lines


def _quote(text: str) -> str:
    return "".join("\\" + c if c in r"\.^$|?*+()[]{}" else c for c in text)


def as_verse_lines(lines: DataFrame, loaded_at: dt.datetime, first_id: int = 0) -> DataFrame:
    """verse_lines rows for freshly read files: shard = file, one load time.

    Ids are consecutive per file in line order, starting at ``first_id`` for
    the first file by name.
    """
    sizes = lines.groupBy("file").agg(F.max("line_no").alias("m"))
    offsets = sizes.select("file", (F.sum(F.col("m") + 1).over(Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, -1))).alias("off"))  # one row per file
    return lines.join(broadcast_if_small(offsets), "file").select(
        (F.lit(first_id) + F.coalesce("off", F.lit(0)) + F.col("line_no")).cast("long").alias("line_id"),
        F.col("file").alias("shard"), "line_no", "line", F.lit(loaded_at).cast("timestamp").alias("loaded_at"))
