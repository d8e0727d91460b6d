"""Entry points for the streaming jobs.

Each job processes the files that have arrived in ``data_dir`` since its last run with the same ``out_dir``, then
returns the cumulative result. Schedule it as often as the tables need refreshing. ``files_per_batch`` limits how
much work is lost if a run is interrupted.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.integration import steps
from blotter.integration.rules import load_rules
from blotter.runtime import job
from blotter.sources.inputs import read_table, ensure_warehouse_copy
from blotter.sources.police import (
    CRIME,
    CRIME_TYPE,
    LOCATION,
    OFFENCE,
    REGISTER,
    REPORTER,
    STATEMENT,
    STATION,
    WITNESS,
)
from blotter.sources.warehouse import Warehouse
from blotter.streaming import merging, tracking
from blotter.streaming.arrivals import FILES_PER_BATCH, read_table_stream


@job
def stream_integrate_crimes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rules_file: str | None = None,
) -> DataFrame:
    """Merge new register rows into the master crime table, after a one-time load of crime types and stations."""
    source = steps.read_source(spark, data_dir, [steps.CRIMES])
    master = ensure_warehouse_copy(spark, data_dir, out_dir, CRIME_TYPE, STATION, CRIME)
    rules = load_rules(rules_file)
    merging.pin_rules(master, "crimes", rules)
    if not master.exists(merging.TIMES_BEFORE_STREAM):
        for step in (steps.CRIME_TYPES, steps.STATIONS):
            step.apply(source, master, rules, merging.START_TAG)
    register = read_table_stream(spark, data_dir, REGISTER, files_per_batch)
    return merging.merge_crimes(
        register, source[LOCATION], source[OFFENCE], master, rules
    )


@job
def stream_integrate_witnesses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rules_file: str | None = None,
) -> DataFrame:
    """Append new reporters to the master witness table, deduplicating across batches."""
    reporters = read_table_stream(spark, data_dir, REPORTER, files_per_batch)
    return merging.merge_witnesses(
        reporters,
        ensure_warehouse_copy(spark, data_dir, out_dir, WITNESS),
        load_rules(rules_file),
    )


@job
def stream_link_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rules_file: str | None = None,
) -> DataFrame:
    """Join the report and reporter streams into statements, with no limit on how late either side can arrive."""
    register, reporters = (
        read_table_stream(spark, data_dir, spec, files_per_batch)
        for spec in (REGISTER, REPORTER)
    )
    master = ensure_warehouse_copy(spark, data_dir, out_dir, STATEMENT)
    return merging.link_statements(register, reporters, master, load_rules(rules_file))


@job
def stream_validate_statuses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Route incoming master crimes to the good, bad and undecided tables, and maintain counts per status."""
    crimes = read_table_stream(spark, data_dir, CRIME, files_per_batch)
    return tracking.route_statuses(crimes, Warehouse(spark, out_dir))


@job
def stream_current_case_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the current state of each crime in the register, handling duplicate and out-of-order rows."""
    register = read_table_stream(spark, data_dir, REGISTER, files_per_batch)
    return tracking.track_case_state(register, Warehouse(spark, out_dir))


@job
def stream_daily_region_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily counts of distinct crimes per region, updating past days as late reports arrive."""
    register = read_table_stream(spark, data_dir, REGISTER, files_per_batch)
    locations = read_table(spark, data_dir, LOCATION)
    return tracking.count_daily_reports(register, locations, Warehouse(spark, out_dir))
