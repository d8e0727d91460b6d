"""Merge a source delivery into the master, reporting a rejected delivery instead of raising."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregates import union_by_name, row_counts
from blotter.plans.integration import run_integration
from blotter.runtime import job
from blotter.sources.police import MASTER_TABLES
from blotter.sources.spec import MissingColumnsError, TableSpec
from blotter.sources.warehouse import MissingTableError, Warehouse
from blotter.streaming.jobs import stream_integrate_crimes

log = logging.getLogger(__name__)

MERGE_MODES: dict[str, Callable[..., DataFrame]] = {
    "batch": run_integration,
    "stream": stream_integrate_crimes,
}


@job
def admit_delivery(
    spark: SparkSession,
    source: str,
    master_dir: str,
    merge: str = "batch",
    rules_file: str | None = None,
) -> DataFrame:
    """Merge a delivery into an existing master, or reject it and list all missing columns; report the rows added.

    A rejected delivery leaves the master unchanged. ``merge`` is ``batch`` for all tables or ``stream`` for crimes.
    """
    if merge not in MERGE_MODES:
        raise ValueError(
            f"unknown merge {merge!r}; choose one of {', '.join(MERGE_MODES)}"
        )
    master = Warehouse(spark, master_dir)
    missing_columns = []
    watermarks = {spec: _get_last_load_number(master, spec) for spec in MASTER_TABLES}
    try:
        MERGE_MODES[merge](spark, source, master_dir, rules_file=rules_file)
    except MissingColumnsError as exc:
        log.warning("delivery %s refused: %s", source, exc)
        missing_columns = exc.columns
    # Merges are append-only, so the loads after each watermark contain exactly the added rows.
    added_df = union_by_name(
        master.read_loads(
            spec, [load for load in master.loads(spec) if load.number > watermark]
        )
        for spec, watermark in watermarks.items()
    )
    return row_counts(rows_added={"master": added_df}).select(
        F.lit(not missing_columns).alias("accepted"),
        F.lit(",".join(missing_columns) or None)
        .cast("string")
        .alias("missing_columns"),
        "rows_added",
    )


def _get_last_load_number(master: Warehouse, spec: TableSpec) -> int:
    loads = master.loads(spec)
    if not loads:
        raise MissingTableError(f"no table {spec.name} in {master.location}")
    return loads[-1].number
