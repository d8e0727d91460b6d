"""SCD Type 2 history of each crime's lead officer, updated incrementally from new and backdated allocations.

Consecutive allocations with the same lead collapse into one version, but a backdated allocation can split that
version later. The start events are therefore stored alongside the history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null
from blotter.operators.aggregates import count_by
from blotter.operators.id_sets import BLOCK, block_index
from blotter.operators.joins import (
    anti_join,
    broadcast_if_small,
    inner_join,
    lookup,
    semi_join,
)
from blotter.operators.narrowing import narrow_to
from blotter.operators.ordering import add_row_numbers
from blotter.runtime import checkpoint_dataframe
from blotter.sources.police import INT, TIME
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse

_LEAD = "lead_police_officer"
# Maximum start events per crime in one task. Spark windows hold this many rows before using a spillable buffer.
MAX_WINDOW_STARTS = 4_096

LEAD_STARTS = TableSpec(
    "lead_starts", {"crime_id": INT, "valid_from": TIME, _LEAD: INT}, sort_by="crime_id"
)
LEAD_HISTORY = TableSpec(
    "lead_history",
    {
        "crime_id": INT,
        "version": INT,
        _LEAD: INT,
        "valid_from": TIME,
        "valid_to": TIME,
        "is_current": "boolean",
    },
)


def apply_allocations(warehouse: Warehouse, allocations: DataFrame) -> DataFrame:
    """Merge allocations into the stored history and return it. Only crimes with new start events are rebuilt."""
    starts = allocations.select("s_reported_crime_id", "work_start_date", _LEAD).toDF(
        *LEAD_STARTS.columns
    )
    starts = checkpoint_dataframe(
        starts.filter(all_not_null(*starts.columns)).distinct()
    )
    stored_starts = narrow_to(warehouse.read_or_empty(LEAD_STARTS), starts, "crime_id")
    new_starts = checkpoint_dataframe(anti_join(starts, stored_starts, starts.columns))
    if not new_starts.isEmpty():
        unchanged_history = anti_join(
            warehouse.read_or_empty(LEAD_HISTORY), new_starts, "crime_id"
        )
        affected_starts = checkpoint_dataframe(
            semi_join(stored_starts, new_starts, "crime_id")
        )
        # Write the history first; otherwise a retry would find no new start events and leave it stale.
        warehouse.replace(
            LEAD_HISTORY,
            unchanged_history.union(build_versions(affected_starts.union(new_starts))),
        )
        warehouse.append(LEAD_STARTS, new_starts)
    return warehouse.read_or_empty(LEAD_HISTORY)


def build_versions(starts: DataFrame, max_starts: int = MAX_WINDOW_STARTS) -> DataFrame:
    """Build a version for each crime's first start event and each lead change, breaking ties by lowest officer id.

    A crime's events are shuffled once to a single task. If its id block exceeds ``max_starts`` events, they are
    spread across tasks to handle skew. Counting by block detects every skewed crime without per-crime counts.
    """
    starts = starts.select("*", block_index("crime_id"))
    skewed_blocks = broadcast_if_small(
        count_by(starts, [BLOCK], "_starts").filter(F.col("_starts") > max_starts)
    )
    non_skewed = lookup(starts, skewed_blocks, BLOCK).filter(F.col("_starts").isNull())
    return _build_versions_by_window(non_skewed).union(
        _build_versions_by_row_number(inner_join(starts, skewed_blocks, BLOCK))
    )


def _build_versions_by_window(starts: DataFrame) -> DataFrame:
    """Build versions in three window passes that share one shuffle and one sort."""
    window = Window.partitionBy("crime_id").orderBy("valid_from", _LEAD)

    def drop_consecutive_duplicates(df: DataFrame, column: str) -> DataFrame:
        is_duplicate = F.lag(column).over(window).eqNullSafe(F.col(column))
        return df.withColumn("_is_repeat", is_duplicate).filter(~F.col("_is_repeat"))

    changes = drop_consecutive_duplicates(
        drop_consecutive_duplicates(starts, "valid_from"), _LEAD
    )
    version = F.row_number().over(window)
    valid_to = F.lead("valid_from").over(window)
    intervals = changes.withColumns({"version": version, "valid_to": valid_to})
    return LEAD_HISTORY.conform(
        intervals.withColumn("is_current", F.col("valid_to").isNull())
    )


def _build_versions_by_row_number(starts: DataFrame) -> DataFrame:
    """Build versions with self-joins on row number instead of a window, so one crime's rows can span many tasks."""
    leads = _with_row_number(
        starts.groupBy("crime_id", "valid_from").agg(F.min(_LEAD).alias(_LEAD))
    )
    previous_leads = leads.withColumn("place", F.col("place") + 1)
    changes = _with_row_number(
        leads.join(previous_leads, ["place", "crime_id", _LEAD], "left_anti").drop(
            "place"
        )
    )

    end_times = changes.select(
        (F.col("place") - 1).alias("place"),
        "crime_id",
        F.col("valid_from").alias("valid_to"),
    )
    first_row_numbers = changes.groupBy("crime_id").agg(F.min("place").alias("first"))
    intervals = inner_join(
        changes.join(end_times, ["place", "crime_id"], "left"),
        first_row_numbers,
        "crime_id",
    )
    version = F.col("place") - F.col("first") + 1
    is_current = F.col("valid_to").isNull()
    return LEAD_HISTORY.conform(
        intervals.withColumns({"version": version, "is_current": is_current})
    )


def _with_row_number(starts: DataFrame) -> DataFrame:
    return add_row_numbers(starts, "place", ["crime_id", "valid_from"])
