"""Streams that incrementally maintain the status quality, case state and daily count tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null
from blotter.functions.dates import to_day
from blotter.integration.rules import status_aggregates
from blotter.mart.staging import stage_status, status_rules
from blotter.operators.aggregates import union_by_name, first_per_key
from blotter.operators.joins import flag_matches, lookup_or_default, semi_join
from blotter.operators.narrowing import narrow_to
from blotter.operators.validation import Split, verdict
from blotter.runtime import checkpoint_dataframe, run_concurrently
from blotter.sources.police import INT, TEXT, TIME
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse
from blotter.streaming.arrivals import process_available_batches

STATUS_ROUTES = {
    route: TableSpec(
        f"{route}_status",
        {"crime_id": INT, "crime_status": TEXT, "date_reported": TIME},
    )
    for route in Split._fields
}
STATUS_QUALITY = TableSpec(
    "status_quality",
    {"verdict": TEXT, "crime_status": TEXT, "row_count": INT, "latest_reported": TIME},
)
CASE_STATE = TableSpec(
    "case_state",
    {
        "crime_id": INT,
        "crime_status": TEXT,
        "date_reported": TIME,
        "date_closed": TIME,
        "rows_seen": INT,
    },
    sort_by="crime_id",
)
DAILY_REPORTS = TableSpec(
    "daily_region_reports",
    {
        "region_id": INT,
        "report_day": "date",
        "crimes": INT,
        "first_reported": TIME,
        "last_reported": TIME,
    },
)
COUNTED_CRIMES = TableSpec(
    "counted_crimes",
    {"region_id": INT, "report_day": "date", "crime_id": INT},
    sort_by="crime_id",
)

# Maximum number of loads in the case state table before it is compacted into one.
MAX_STATE_LOADS = 16


def route_statuses(crimes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Route each streamed crime to a table by validation verdict; return the counts per verdict and status."""

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        increments = batch_df.withColumns(
            {"row_count": F.lit(1), "latest_reported": F.col("date_reported")}
        )
        counts = (
            union_by_name([increments, warehouse.read_or_empty(STATUS_QUALITY)])
            .groupBy("verdict", "crime_status")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.max("latest_reported").alias("latest_reported"),
            )
        )
        append_tasks = [
            partial(
                warehouse.append, spec, batch_df.filter(F.col("verdict") == route), tag
            )
            for route, spec in STATUS_ROUTES.items()
        ]
        run_concurrently(
            warehouse.spark,
            [*append_tasks, partial(warehouse.replace, STATUS_QUALITY, counts, tag)],
        )

    validated_crimes = stage_status(crimes, "date_reported").withColumn(
        "verdict", verdict(status_rules())
    )
    process_available_batches(validated_crimes, warehouse, "statuses", write_batch)
    return warehouse.read_or_empty(STATUS_QUALITY)


def track_case_state(
    register: DataFrame, warehouse: Warehouse, max_loads: int = MAX_STATE_LOADS
) -> DataFrame:
    """Upsert the register stream into the case state table and return the current row for each crime.

    Each batch is merged with the stored state of the affected crimes, and only those are appended as new
    versions. Every ``max_loads`` batches the table is compacted to drop superseded versions. Read it with
    ``read_current_case_state``.
    """

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        affected_versions = semi_join(
            narrow_to(warehouse.read_or_empty(CASE_STATE), batch_df, "crime_id"),
            batch_df,
            "crime_id",
        )
        # The stored state is a partial aggregate of all register rows processed so far for that crime.
        previous_states = _get_latest_versions(affected_versions).withColumnsRenamed(
            {"date_reported": "reported_date", "date_closed": "closed_date"}
        )
        by_crime = union_by_name(
            [previous_states, batch_df.withColumn("rows_seen", F.lit(1))]
        ).groupBy("crime_id")
        updated_states = by_crime.agg(
            *status_aggregates(),
            F.min("reported_date").alias("date_reported"),
            F.sum("rows_seen").alias("rows_seen"),
        )
        warehouse.append(CASE_STATE, updated_states, tag)
        if len(warehouse.loads(CASE_STATE)) > max_loads:
            warehouse.replace(CASE_STATE, read_current_case_state(warehouse))

    reports = register.filter(all_not_null("crime_id")).select(
        "crime_id", "crime_status", "reported_date", "closed_date"
    )
    process_available_batches(reports, warehouse, "case_state", upsert_batch)
    return read_current_case_state(warehouse)


def read_current_case_state(warehouse: Warehouse) -> DataFrame:
    """Return the latest stored state of each crime."""
    loads = warehouse.loads(CASE_STATE)
    versions = warehouse.read_loads(CASE_STATE, loads)
    return _get_latest_versions(versions) if len(loads) > 1 else versions


def count_daily_reports(
    register: DataFrame, locations: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Maintain and return exact distinct crime counts per region and day from the register stream."""
    dedup_keys = list(COUNTED_CRIMES.columns)

    def build_time_range_aggs(first_col: str, last_col: str) -> list[Column]:
        return [
            F.min(first_col).alias("first_reported"),
            F.max(last_col).alias("last_reported"),
        ]

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        with_region = lookup_or_default(
            batch_df,
            narrow_to(locations, batch_df, "location_id"),
            "location_id",
            "region_id",
        )
        batch_crimes = with_region.groupBy(*dedup_keys).agg(
            *build_time_range_aggs("reported_date", "reported_date")
        )
        counted_crimes = narrow_to(
            warehouse.read_or_empty(COUNTED_CRIMES), batch_df, "crime_id"
        )
        batch_crimes = checkpoint_dataframe(
            flag_matches(
                batch_crimes, counted_crimes, dedup_keys, "is_counted", null_safe=True
            )
        )

        increments = batch_crimes.withColumn(
            "crimes", (~F.col("is_counted")).cast("long")
        )
        by_region_day = union_by_name(
            [increments, warehouse.read_or_empty(DAILY_REPORTS)]
        ).groupBy("region_id", "report_day")
        counts = by_region_day.agg(
            F.sum("crimes").alias("crimes"),
            *build_time_range_aggs("first_reported", "last_reported"),
        )
        # Write the counts first, or a batch replayed after failing between the writes would skip its own crimes.
        warehouse.replace(DAILY_REPORTS, counts, tag)
        warehouse.append(COUNTED_CRIMES, batch_crimes.filter(~F.col("is_counted")), tag)

    valid_reports = register.filter(all_not_null("crime_id", "reported_date"))
    reports = valid_reports.select(
        "crime_id",
        "location_id",
        "reported_date",
        to_day("reported_date").alias("report_day"),
    )
    process_available_batches(reports, warehouse, "daily_reports", write_batch)
    return warehouse.read_or_empty(DAILY_REPORTS)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each crime, ranked by ``rows_seen``, which increases with every version."""
    return first_per_key(versions, ["crime_id"], [-F.col("rows_seen")])
