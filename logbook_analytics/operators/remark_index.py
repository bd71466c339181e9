"""Searching the remarks: a stored inverted index, ranked by BM25.

The index is built once from the observations.  A search reads only the
entries of its own terms, which lie together because the index is sorted by
term, and the texts of the best remarks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .feed import base_records
from .remarks import composed, terms

SATURATION, LENGTH_SHARE = 1.2, 0.75  # BM25's k1 and b


def write_index(obs: DataFrame, path: str) -> None:
    """Index the distinct remarks that hold a term, in the new folder ``path``.

    ``remarks`` has each text with its number of records, ``entries`` how often
    each term occurs in each remark, and ``totals`` the number of remarks and
    of terms in them.
    """
    spark, root = obs.sparkSession, path.rstrip("/")
    texts = base_records(obs.select("RecID", "Remarks")).where("Remarks IS NOT NULL").groupBy(
        F.col("Remarks").alias("remark")).agg(F.count(F.lit(1)).alias("n_records"))
    texts.select(F.monotonically_increasing_id().alias("id"), "remark", "n_records").write.parquet(f"{root}/remarks")

    found = spark.read.parquet(f"{root}/remarks").select("id", composed("remark").alias("text")).select(
        "id", terms("text").alias("terms")).where(F.size("terms") > 0)
    entries = found.select("id", F.size("terms").alias("length"), F.explode("terms").alias("term")).groupBy(
        "term", "id", "length").agg(F.count(F.lit(1)).alias("times"))
    # Ranges of term and id, so that a frequent term fills several files.
    entries.repartitionByRange("term", "id").sortWithinPartitions("term", "id").write.parquet(f"{root}/entries")
    found.agg(F.count(F.lit(1)).alias("n_remarks"), F.sum(F.size("terms")).alias("n_terms")).write.parquet(f"{root}/totals")


def search(spark: SparkSession, path: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """``search, rank, remark, score, n_records``: the ``k`` best remarks for each search, ties by text.

    Repeated words of a search count once.  A search without any term that
    the remarks hold finds nothing.
    """
    root = path.rstrip("/")
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select(
        "search", F.explode(F.array_distinct(terms(composed("search")))).alias("term")).collect()
    # Words of the searches, not of the remarks: few, and known here so that the scan skips all other terms.
    words = sorted({r.term for r in asked})
    entries = spark.read.parquet(f"{root}/entries").where(F.col("term").isin(words))
    n_remarks, n_terms = spark.read.parquet(f"{root}/totals").first()
    mean = (n_terms or 0) / n_remarks if n_remarks else 1.0
    holding = {r.term: r.n for r in entries.groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(r.search, r.term, holding[r.term]) for r in asked if r.term in holding]
    wanted = F.broadcast(spark.createDataFrame(rows, "search string, term string, n bigint"))
    rare = F.log(1 + (n_remarks - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damped = F.col("times") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean)
    scores = entries.join(wanted, "term").groupBy("search", "id").agg(
        F.round(F.sum(rare * (SATURATION + 1) * F.col("times") / damped), 9).alias("score"))
    best = scores.withColumn("r", F.rank().over(Window.partitionBy("search").orderBy(F.desc("score")))).where(F.col("r") <= k)
    order = Window.partitionBy("search").orderBy(F.desc("score"), "remark")
    return best.join(spark.read.parquet(f"{root}/remarks"), "id").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("search", "rank", "remark", "score", "n_records")
