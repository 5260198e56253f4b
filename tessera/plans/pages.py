"""Jobs over the text extracted from web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.urls import host_of
from tessera.operators.line_spread import line_spreads, page_spreads
from tessera.session import RunFolder
from tessera.tables import read_table


def label_documents_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Host of every page and how far its lines spread over hosts; writes every different line with its spread.

    Tells a site's own text from text that many sites carry.  A page without lines has 0 in all three counts.
    """
    pages = read_table(spark, folder, "page_texts").select("page_id", host_of(F.col("url")).alias("host"), "text")
    out = RunFolder(spark, "label_documents_by_site", folder)
    spreads = spark.read.parquet(out.write(line_spreads(pages), "line_spreads"))
    labelled = pages.select("page_id", "host").join(page_spreads(pages, spreads), "page_id", "left")
    return labelled.fillna(0, ["lines", "shared_lines", "max_spread"])
