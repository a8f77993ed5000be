"""Batch queries over a folder of tables, one function per query.

Every function takes ``(spark, folder)``, where ``folder`` holds the parquet
tables (``position_reports``, ``report_lines``, ``speed_checks``,
``segment_checks``), and returns a lazy DataFrame.  Parameterized queries use
the standard parameter set below; the operators they call take any values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneflow.functions.time import BATCH
from laneflow.operators import (audits, checks, exits, filters, jams, late, passages, segments, speeders, traffic,
                                trips)
from laneflow.plans import runs
from laneflow.sources import lines as line_ops
from laneflow.sources.storage import fresh_path
from laneflow.sources.tables import (
    position_reports,
    read_table,
    report_lines,
    segment_checks,
    speed_checks,
)

# Standard parameters of the speeder report: a limit of 60 mph on segments
# 2 to 7 eastbound, in 30-minute windows.
SPEED = 60
WINDOW_SECONDS = 1800
START_SEGMENT = 2
END_SEGMENT = 7
# Standard watched segment of the segment speed jobs, and the top-k depth.
SEGMENT = 5
TOP_K = 3
QUARTER_HOUR = 900


def _speeder_args():
    return SPEED, WINDOW_SECONDS, START_SEGMENT, END_SEGMENT


# --- exit lane -------------------------------------------------------------

def exit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly exit-lane report counts per expressway."""
    return exits.exit_counts(position_reports(spark, folder))


def exit_lane_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Exit-lane reports projected to time, xway, lane."""
    return filters.exit_lane_reports(position_reports(spark, folder))


def exit_counts_quarter_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Exit-lane report counts per expressway in 15-minute windows."""
    return exits.exit_counts(position_reports(spark, folder), QUARTER_HOUR)


# --- speeders --------------------------------------------------------------

def eastbound_range_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Eastbound reports on the standard stretch, as the speeder report reads them."""
    return filters.eastbound_range_reports(position_reports(spark, folder), START_SEGMENT,
                                           END_SEGMENT)


def vehicle_xway_avg_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated average per (window, vid, xway) on the stretch; no limit."""
    return speeders.vehicle_xway_avg_speeds(position_reports(spark, folder), WINDOW_SECONDS,
                                            START_SEGMENT, END_SEGMENT)


def speeding_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle windows whose truncated average exceeds the limit."""
    return speeders.speeding_vehicles(position_reports(spark, folder), *_speeder_args())


def speeder_report(spark: SparkSession, folder: str) -> DataFrame:
    """Speeders listed per expressway and window."""
    return speeders.speeder_report(position_reports(spark, folder), *_speeder_args())


def speeder_share(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles seen and vehicles speeding per expressway and window."""
    return speeders.speeder_share(position_reports(spark, folder), *_speeder_args())


def speeder_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How many windows each vehicle sped in, per expressway."""
    return speeders.speeder_frequency(position_reports(spark, folder), *_speeder_args())


def speeder_reports_all_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The speeder report for every parameter set in speed_checks, in one job."""
    return checks.speeder_reports_for_checks(position_reports(spark, folder),
                                             speed_checks(spark, folder))


# --- segment speeds --------------------------------------------------------

def segment_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports on the watched segment, as the segment jobs read them."""
    return filters.segment_reports(position_reports(spark, folder), SEGMENT)


def segment_vehicle_hour_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Per-vehicle hourly averages on the segment with their first time."""
    return segments.segment_vehicle_hour_speeds(position_reports(spark, folder), SEGMENT)


def segment_avg_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Per-vehicle hourly averages on the segment."""
    return segments.segment_avg_speeds(position_reports(spark, folder), SEGMENT)


def segment_fastest(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest vehicle per expressway and hour on the segment."""
    return segments.segment_fastest(position_reports(spark, folder), SEGMENT)


def segment_top3(spark: SparkSession, folder: str) -> DataFrame:
    """The three fastest vehicles per expressway and hour on the segment."""
    return segments.segment_top(position_reports(spark, folder), SEGMENT, TOP_K)


def _segment_check_hours(spark: SparkSession, folder: str) -> DataFrame:
    paired = checks.pair_segment_checks(position_reports(spark, folder),
                                        segment_checks(spark, folder))
    rows = paired.select("check_id", "time", "vid", "spd", "xway")
    return segments.vehicle_hours_of(rows, BATCH, ["check_id"])


def segment_speeds_all_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per-vehicle hourly averages for every watched segment, in one job."""
    return _segment_check_hours(spark, folder).select("check_id", "vid", "xway", "avg_spd")


def segment_fastest_all_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest vehicle per expressway and hour for every watched segment."""
    hours = _segment_check_hours(spark, folder)
    return segments.fastest_per_xway(hours, BATCH, ["check_id"]).select(
        "check_id", "vid", "xway", "avg_spd")


def all_segments_avg_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Per-vehicle hourly averages on every segment at once."""
    return segments.all_segments_avg_speeds(position_reports(spark, folder))


def all_segments_fastest(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest vehicle per segment, expressway and hour."""
    return segments.all_segments_fastest(position_reports(spark, folder))


# --- traffic statistics and audits ----------------------------------------

def segment_traffic_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly reports, vehicles and mean speed per expressway, direction, segment."""
    return traffic.segment_traffic_stats(position_reports(spark, folder))


def xway_hour_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly summary per expressway."""
    return traffic.xway_hour_summary(position_reports(spark, folder))


def approx_vehicle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct vehicles per expressway and hour."""
    return traffic.approx_vehicle_counts(position_reports(spark, folder))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile speed per expressway and hour."""
    return traffic.approx_speed_quantiles(position_reports(spark, folder))


def repeated_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reports that occur more than once, with their number of copies."""
    return audits.repeated_reports(position_reports(spark, folder))


def multi_xway_vehicle_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle-hours that span several expressways."""
    return audits.multi_xway_vehicle_hours(position_reports(spark, folder))


# --- raw lines -------------------------------------------------------------

def report_line_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each job can parse each raw line."""
    return line_ops.line_checks(report_lines(spark, folder))


def report_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines written as typed reports, and unparsable ones to a quarantine; returns the reports."""
    return line_ops.ingested(report_lines(spark, folder), fresh_path(spark, "report-ingest"))[0]


def report_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that the typed load rejects, unchanged."""
    return line_ops.quarantined_lines(report_lines(spark, folder))


def report_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file: lines, rejected lines and which job runs would pass."""
    return line_ops.report_file_audit(report_lines(spark, folder))


def ingested_exit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly exit counts per file from the lines the typed load accepts."""
    accepted, _ = line_ops.ingested(report_lines(spark, folder), fresh_path(spark, "report-ingest"))
    return exits.exit_counts(accepted, by=["file_name"])


def exit_counts_run(spark: SparkSession, folder: str) -> DataFrame:
    """The exit count job run once per raw file; failing files give nothing."""
    return runs.exit_counts_per_run(report_lines(spark, folder))


def speeder_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """The speeder job run once per raw file with the standard parameters."""
    return runs.speeder_report_per_run(report_lines(spark, folder), *_speeder_args())


def segment_speeds_run(spark: SparkSession, folder: str) -> DataFrame:
    """The segment job's averages, run once per raw file."""
    return runs.segment_outputs_per_run(report_lines(spark, folder), SEGMENT)[0]


def segment_fastest_run(spark: SparkSession, folder: str) -> DataFrame:
    """The segment job's fastest vehicles, run once per raw file."""
    return runs.segment_outputs_per_run(report_lines(spark, folder), SEGMENT)[1]


def late_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Exit-lane lines a zero-lateness hourly stream would drop as late."""
    return late.late_exit_lines(report_lines(spark, folder))


# Standard drop in mean speed that flags a slowdown.
SLOWDOWN_MPH = 20


def segment_slowdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Segments whose hourly mean speed fell by 20 mph or more from the hour before."""
    return traffic.segment_slowdowns(position_reports(spark, folder), SLOWDOWN_MPH)


def segment_speed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-over-hour change of each vehicle's mean speed on every segment."""
    return traffic.segment_speed_changes(position_reports(spark, folder))


# --- trips, stops and passages ----------------------------------------------

def vehicle_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Where and when each vehicle entered and left an expressway."""
    return trips.vehicle_trips(position_reports(spark, folder))


def stopped_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles standing still, with how many others stood in the segment meanwhile."""
    return trips.stopped_vehicles(position_reports(spark, folder))


def stretch_passage_speeders(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles that drove the standard stretch too fast by distance over elapsed time."""
    return trips.stretch_passage_speeders(position_reports(spark, folder), SPEED, START_SEGMENT, END_SEGMENT)


def toll_bills(spark: SparkSession, folder: str) -> DataFrame:
    """What each vehicle owes per expressway, at prices that rise with the traffic."""
    return passages.toll_bills(position_reports(spark, folder))


def travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Median travel time from every segment to every later one, by hour of departure."""
    return passages.travel_times(position_reports(spark, folder))


def traffic_jams(spark: SparkSession, folder: str) -> DataFrame:
    """Connected stretches of slow road and time, with the vehicles caught in them."""
    return jams.traffic_jams(position_reports(spark, folder))


def lateness_allowances(spark: SparkSession, folder: str) -> DataFrame:
    """Exit-lane reports that an hourly stream would lose at each lateness allowance."""
    return late.lateness_allowances(read_table(spark, folder, "line_arrivals"))
