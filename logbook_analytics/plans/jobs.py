"""Jobs over an archive folder: ``job(spark, data_dir) -> DataFrame``.

Each job reads the tables it needs from ``data_dir`` (one Parquet dataset
per table) and returns a lazy DataFrame; nothing runs until the caller
writes or collects it.  The few jobs that must look at data while planning
(the header of export lines, iterative graph algorithms, the heavy-hitter
cut) say so in their operator's documentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    adjusted, approx, archive, cleaning, cohesion, dependencies, extremes, feed, graph, history, impute, overlap, profiling,
    remark_index, remarks, routes, shifts, temperature, wind)
from ..operators.topk import first_n
from ..sources import lines as lines_source
from ..sources.tables import read_feed, read_lines, read_observations
from ..streaming.common import new_state_folder
from . import report

# Columns of the observation table a report reads.
_REPORT_INPUT = ["Nationality", "Year", "Month", "VoyageFrom", "VoyageTo", "ProbTair"]


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, data_dir)


# Reports -------------------------------------------------------------------


def logbook_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report from export lines split on every comma."""
    raw = lines_source.ingest_literal(read_lines(spark, data_dir))
    return report.logbook_report(raw)


def logbook_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report from export lines read with quote rules."""
    raw = lines_source.ingest_quoted(read_lines(spark, data_dir))
    return report.logbook_report(raw)


def logbook_report_from_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report from the observation table."""
    return report.logbook_report(_obs(spark, data_dir).select(*_REPORT_INPUT))


def raw_nationality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five smallest nationality values of the export lines, uncleaned."""
    raw = lines_source.ingest_literal(read_lines(spark, data_dir))
    values = raw.where(F.col("Nationality").isNotNull()).select(F.col("Nationality").alias("value")).distinct()
    return first_n(values, "value", 5)


# Export lines ----------------------------------------------------------------


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_source.scan_lines(read_lines(spark, data_dir))


def header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_source.header_columns(read_lines(spark, data_dir))


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_source.drop_header_lines(read_lines(spark, data_dir))


def ingest_logbook_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_source.ingest_literal(read_lines(spark, data_dir))


def ingest_logbook_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_source.ingest_quoted(read_lines(spark, data_dir))


def ingest_mode_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_source.reading_differences(read_lines(spark, data_dir))


# Cleaning and validation -------------------------------------------------------


def clean_logbook(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_logbook(_obs(spark, data_dir))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.select_columns(_obs(spark, data_dir), ["voyageto", "YEAR", "Nationality"])


def strip_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.strip_spaces_columns(_obs(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_missing(_obs(spark, data_dir), "VoyageFrom")


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_numbers(_obs(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quarantine_bad_rows(_obs(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.missing_value_profile(_obs(spark, data_dir))


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.dedupe_observations(_obs(spark, data_dir))


def duplicate_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.duplicate_record_ids(_obs(spark, data_dir))


# Profiling ------------------------------------------------------------------------


def count_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.count_observations(_obs(spark, data_dir))


def distinct_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_known(_obs(spark, data_dir), "Nationality")


def distinct_raw_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_raw(_obs(spark, data_dir), "Nationality")


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_years(_obs(spark, data_dir))


def distinct_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_known(_obs(spark, data_dir), "VoyageFrom", "origin")


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.year_bounds(_obs(spark, data_dir))


def year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.year_span(_obs(spark, data_dir))


def observations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.observations_per_year(_obs(spark, data_dir))


def yearly_count_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return extremes.yearly_count_bounds(profiling.observations_per_year(_obs(spark, data_dir)))


def extreme_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return extremes.extreme_years_of(_obs(spark, data_dir))


def extreme_year_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return extremes.extreme_year_lists(extremes.extreme_years_of(_obs(spark, data_dir)))


def count_distinct_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.count_distinct_departures(_obs(spark, data_dir))


def count_departure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.count_groups(routes.observations_per_departure(_obs(spark, data_dir)))


def observations_per_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.observations_per_departure(_obs(spark, data_dir))


def first_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.first_nationalities(_obs(spark, data_dir))


def first_raw_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.first_raw_nationalities(_obs(spark, data_dir))


def observations_per_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.observations_per_year_month(_obs(spark, data_dir))


def observations_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.observations_per_decade(_obs(spark, data_dir))


def nationality_share_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.nationality_share_per_year(_obs(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.year_over_year_change(_obs(spark, data_dir))


# Routes ------------------------------------------------------------------------------


def complete_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.complete_routes(_obs(spark, data_dir))


def canonical_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.canonical_routes(routes.complete_routes(_obs(spark, data_dir)))


def directed_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.directed_route_counts(routes.complete_routes(_obs(spark, data_dir)))


def undirected_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.undirected_route_counts(routes.complete_routes(_obs(spark, data_dir)))


def top_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.top_departures(_obs(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.top_destinations(_obs(spark, data_dir))


def top_directed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.top_directed_routes(_obs(spark, data_dir))


def top_undirected_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.top_undirected_routes(_obs(spark, data_dir))


def reciprocal_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.reciprocal_routes(routes.complete_routes(_obs(spark, data_dir)))


def self_loop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.self_loop_counts(routes.complete_routes(_obs(spark, data_dir)))


def place_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.place_degrees(routes.complete_routes(_obs(spark, data_dir)))


def distinct_routes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.distinct_routes_per_year(_obs(spark, data_dir))


def route_active_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_active_years(_obs(spark, data_dir))


def top_route_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.top_route_per_year(_obs(spark, data_dir))


def departures_per_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.departures_per_nationality(_obs(spark, data_dir))


def top_routes_per_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.top_routes_per_nationality(_obs(spark, data_dir))


def place_year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.place_year_span(_obs(spark, data_dir))


def place_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.place_spelling_groups(_obs(spark, data_dir))


def normalized_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.normalized_route_counts(_obs(spark, data_dir))


# Temperature ---------------------------------------------------------------------------


def monthly_temperature_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature.monthly_temperature_totals(_obs(spark, data_dir))


def monthly_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature.monthly_mean_temperature(_obs(spark, data_dir))


def hottest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature.hottest_month(_obs(spark, data_dir))


def monthly_mean_temperature_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature.monthly_mean_temperature_by_year(_obs(spark, data_dir))


def yearly_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature.yearly_temperature_anomaly(_obs(spark, data_dir))


def route_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature.route_mean_temperature(_obs(spark, data_dir))


def nationality_monthly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature.nationality_monthly_temperature(_obs(spark, data_dir))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature.temperature_outliers(_obs(spark, data_dir))


def missing_temperature_share_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature.missing_temperature_share_per_year(_obs(spark, data_dir))


def impute_missing_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.impute_missing_temperature(_obs(spark, data_dir))


def imputation_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.imputation_holdout_error(_obs(spark, data_dir))


# Feed ----------------------------------------------------------------------------------


def apply_feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.apply_feed_corrections(_obs(spark, data_dir), read_feed(spark, data_dir))


def dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.dedupe_feed(read_feed(spark, data_dir))


def feed_versions_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_versions_per_record(read_feed(spark, data_dir), _obs(spark, data_dir))


def feed_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_source_summary(read_feed(spark, data_dir), _obs(spark, data_dir))


def correction_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.correction_field_changes(_obs(spark, data_dir), read_feed(spark, data_dir))


def corrected_monthly_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.corrected_monthly_mean_temperature(_obs(spark, data_dir), read_feed(spark, data_dir))


def corrected_observations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.corrected_observations_per_year(_obs(spark, data_dir), read_feed(spark, data_dir))


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.late_feed_rows(read_feed(spark, data_dir))


# Approximate ---------------------------------------------------------------------------


def approx_distinct_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_departures(_obs(spark, data_dir))


def approx_route_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_route_heavy_hitters(_obs(spark, data_dir))


def approx_monthly_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_temperature_quantiles(_obs(spark, data_dir))


def approx_distinct_routes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_routes_per_year(_obs(spark, data_dir))


# Route network -------------------------------------------------------------------------


def place_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.place_components(_obs(spark, data_dir))


def hops_from_top_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.hops_from_top_departure(_obs(spark, data_dir))


def place_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.place_rank(_obs(spark, data_dir))


def similar_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.similar_place_names(_obs(spark, data_dir))


# Remarks and adjusted temperature --------------------------------------------------------


def remark_terms_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return remarks.remark_terms_per_decade(_obs(spark, data_dir))


def adjusted_yearly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted.adjusted_yearly_temperature(_obs(spark, data_dir))


# Keeping the archive ---------------------------------------------------------------------


def export_corrected_logbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected records as export lines; ``archive.write_exports`` writes them to files."""
    return archive.export_lines(feed.apply_feed_corrections(_obs(spark, data_dir), read_feed(spark, data_dir)))


def record_history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every record, from the stored history; ``history.as_of`` reads the archive of any date from it."""
    path = new_state_folder(spark, "history")
    history.write_history(history.record_history(_obs(spark, data_dir), read_feed(spark, data_dir)), path)
    return history.read_history(spark, path)


# Patterns in the records and the route network -------------------------------------------

SEARCHES = ["fog", "heavy gale", "sail sighted to leeward"]


def remark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best remarks for some searches, from a stored index that answers further ones too."""
    path = new_state_folder(spark, "remark-index")
    remark_index.write_index(_obs(spark, data_dir), path)
    return remark_index.search(spark, path, SEARCHES)


def wind_force_from_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind.wind_forces(_obs(spark, data_dir))


def temperature_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts.temperature_shifts(_obs(spark, data_dir))


def field_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return dependencies.field_dependencies(_obs(spark, data_dir))


def route_overlap_between_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlap.route_overlap_between_years(_obs(spark, data_dir))


def strongly_connected_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohesion.strongly_connected_places(_obs(spark, data_dir))


def place_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohesion.place_cores(_obs(spark, data_dir))
