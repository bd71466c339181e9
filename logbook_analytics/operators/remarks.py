"""What officers wrote about: terms in the remarks, counted per decade."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_int
from .feed import base_records
from .lookup import bounded_broadcast

# Stands for all records of a decade among its terms; no term is empty.
ALL_RECORDS = ""


def composed(text: Column | str) -> Column:
    """The text in Unicode NFC."""

    @F.arrow_udf("string")
    def nfc(texts: pa.Array) -> pa.Array:
        return pa.array([t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())

    return nfc(text)


def terms(text: Column | str) -> Column:
    """The terms of an NFC text in order: unbroken runs of letters and combining marks, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))


def remark_terms_per_decade(obs: DataFrame) -> DataFrame:
    """``decade, term, n_records, share`` for every term of the remarks.

    A term is an unbroken run of letters and combining marks, in lower case.
    Each record counts once per term.  ``share`` relates to the decade's
    records that have a year and a remark, with or without terms.
    """
    year = parse_int("Year")
    dated = base_records(obs.select("RecID", "Year", "Remarks")).where(year.isNotNull() & F.col("Remarks").isNotNull())
    distinct = F.array_distinct(terms("text"))
    counts = (
        dated.select((F.floor(year / 10) * 10).cast("int").alias("decade"), composed("Remarks").alias("text"))
        .select("decade", F.explode(F.array_append(distinct, F.lit(ALL_RECORDS))).alias("term"))
        .groupBy("decade", "term")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .checkpoint(eager=True)
    )
    totals = counts.where(F.col("term") == ALL_RECORDS).select("decade", F.col("n_records").alias("n_all"))
    return counts.where(F.col("term") != ALL_RECORDS).join(bounded_broadcast(totals), "decade").select(
        "decade", "term", "n_records", (F.col("n_records") / F.col("n_all")).alias("share"))
