"""Raw measurement CSV lines parsed by their file's header.

Line 0 of each file is its header (a leading byte-order mark and a trailing
CR removed); its comma-separated fields name the columns of the file's data
lines.  A data line loses one trailing CR and is split on commas with no
quoting and no trimming.  It is good when it has as many fields as the
header and its height and weight are finite decimal numbers; otherwise its
status is the first failing reason: ``blank``, ``field_count`` or
``bad_number``.

Each line is matched with its file's header by a join on the file name.
The header table holds one row per file, so it is broadcast after a size
check; a file holding a third of all lines then costs no more than any
other, because nothing is shuffled by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import strip_one_cr
from tessera.operators.joins import broadcast_if_small

BOM = "\ufeff"  # byte-order mark
# A finite decimal number: optional sign, digits with an optional fraction, or
# a bare fraction; nothing else, not even surrounding spaces.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

OUTPUT_COLUMNS = ["file", "line_no", "status", "breed", "height", "weight", "age"]


def _field(fields: Column, header: Column, name: str) -> Column:
    """The field named ``name`` by the header, or null when the header lacks it."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.element_at(fields, pos.cast("int")))


def headers(lines: DataFrame) -> DataFrame:
    """(file, header array<string>) from line 0 of every file."""
    text = strip_one_cr(F.col("line"))
    text = F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)
    return lines.where(F.col("line_no") == 0).select("file", F.split(text, ",", -1).alias("header"))


def parse(measure_csv: DataFrame) -> DataFrame:
    """(file, line_no, line, status, breed, height, weight, age) per data line.

    Repeated copies of a (file, line_no) row are dropped first.
    """
    lines = measure_csv.dropDuplicates(["file", "line_no"])
    data = lines.where(F.col("line_no") != 0).join(broadcast_if_small(headers(lines)), "file", "left")
    text = strip_one_cr(F.col("line"))
    fields = F.split(text, ",", -1)
    header = F.col("header")
    height, weight = _field(fields, header, "height"), _field(fields, header, "weight")
    status = (
        F.when(text == "", "blank")
        .when(header.isNull() | (F.size(fields) != F.size(header)), "field_count")
        .when(~(height.rlike(NUMBER) & weight.rlike(NUMBER)), "bad_number")
        .otherwise("ok")
    )
    parsed = data.select("file", "line_no", "line", "header", fields.alias("fields"), status.alias("status"))
    good = F.col("status") == "ok"
    f, h = F.col("fields"), F.col("header")
    return parsed.select(
        "file", "line_no", "line", "status",
        F.when(good, _field(f, h, "breed")).alias("breed"),
        F.when(good, _field(f, h, "height").cast("double")).alias("height"),
        F.when(good, _field(f, h, "weight").cast("double")).alias("weight"),
        F.when(good, _field(f, h, "age").try_cast("int")).alias("age"),
    )
