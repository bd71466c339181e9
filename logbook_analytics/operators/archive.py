"""Keeping the archive: taking in exported records, checking them and writing exports.

The archive holds one record per RecID.  Observations already in it come
first; export files add the records it lacks, and corrections from the feed
apply to both.  Every choice between rows is a maximum over a fixed order, so
the result does not depend on when rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import OBS_COLUMNS
from .cleaning import clean_logbook, with_problems
from .feed import merge_winners


def add_exported_records(obs: DataFrame, exported: DataFrame) -> DataFrame:
    """``obs`` plus the records that only export lines hold.

    ``exported`` has ``file_name``, ``line_no`` and the observation columns.
    Of several lines with one RecID the last by file name and line number
    counts; lines without a RecID are left out.
    """
    fields = [c for c in OBS_COLUMNS if c != "RecID"]
    last = exported.where("RecID IS NOT NULL").groupBy("RecID").agg(
        F.max(F.struct("file_name", "line_no", *fields)).alias("row"))
    new = last.join(obs.select("RecID"), "RecID", "left_anti")
    return obs.select(OBS_COLUMNS).union(new.select("RecID", *[f"row.{c}" for c in fields]))


def checked_records(obs: DataFrame, exported: DataFrame, winners: DataFrame) -> DataFrame:
    """Every archive record after corrections, raw, with ``updated_at`` and ``reasons`` to reject it (else NULL).

    Export lines without a RecID come along as rejected records.
    """
    records = merge_winners(add_exported_records(obs, exported), winners)
    nameless = exported.where("RecID IS NULL").select(
        *OBS_COLUMNS, F.lit(None).cast("timestamp").alias("updated_at"), F.lit("no_record_number").alias("reasons"))
    return with_problems(records, missing_fields=False).unionByName(nameless)


def accepted_records(checked: DataFrame) -> DataFrame:
    """The records without a reason to reject them, cleaned."""
    return clean_logbook(checked.where("reasons IS NULL").drop("reasons"))


def _on_one_line(name: str) -> Column:
    return F.translate(name, "\r\n", "  ")


def export_lines(records: DataFrame) -> DataFrame:
    """``RecID`` and ``value``, the record as a line of a logbook export.

    Fields with a comma or a double quote are quoted, NULL is an empty field
    and line breaks inside a field become spaces.
    """
    def field(name: str) -> Column:
        text = _on_one_line(name)
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike('[,"]'), quoted).otherwise(F.coalesce(text, F.lit("")))

    return records.select("RecID", F.concat_ws(",", *map(field, OBS_COLUMNS)).alias("value"))


def write_exports(records: DataFrame, path: str) -> None:
    """Write the records as export files into the new folder ``path``, each with a header line."""
    records.select(*[_on_one_line(c).alias(c) for c in OBS_COLUMNS]).write.csv(
        path, header=True, escape='"', nullValue="", emptyValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
