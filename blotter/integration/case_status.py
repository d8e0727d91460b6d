"""Upsert case status changes into the master, since the insert-only merge never updates existing crimes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null
from blotter.integration.rules import DEFAULT_RULES, MergeRules, status_aggregates
from blotter.operators.aggregates import union_by_name
from blotter.operators.joins import lookup
from blotter.runtime import checkpoint_dataframe
from blotter.sources.police import INT, TEXT, TIME
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse

CASE_STATUS = TableSpec(
    "case_status",
    {
        "reported_crime_id": INT,
        "date_reported": TIME,
        "crime_status": TEXT,
        "date_closed": TIME,
    },
)

# An offset id may collide with an unrelated master crime, so the report time must match as well.
_MERGE_KEYS = ("reported_crime_id", "date_reported")


def merge_register_statuses(
    target: DataFrame, register: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Merge the register into the target and return every row with its ``action``: inserted, updated or unchanged."""
    changes = _build_status_changes(register, target, rules)
    current_state = F.struct("crime_status", "date_closed")
    # Change keys are never null. A null-safe join adds no null filter, so it shares its shuffle with the inserts.
    joined = lookup(target, changes.filter("is_stored"), _MERGE_KEYS, null_safe=True)
    has_changed = F.col("change").isNotNull() & ~F.col("change").eqNullSafe(
        current_state
    )
    existing = joined.select(
        *_MERGE_KEYS,
        F.coalesce("change", current_state).alias("state"),
        F.when(has_changed, "updated").otherwise("unchanged").alias("action"),
    )
    inserted = changes.filter(~F.col("is_stored")).select(
        *_MERGE_KEYS, "change", F.lit("inserted")
    )
    return existing.union(inserted).select(*_MERGE_KEYS, "state.*", "action")


def upsert_statuses(
    warehouse: Warehouse, register: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Upsert the register into the case status table. The old rows remain visible until the write completes."""
    merged = checkpoint_dataframe(
        merge_register_statuses(warehouse.read(CASE_STATUS), register, rules)
    )
    warehouse.replace(CASE_STATUS, merged)
    return merged


def _build_status_changes(
    register: DataFrame, target: DataFrame, rules: MergeRules
) -> DataFrame:
    """Return each crime's current status in the register and whether the crime exists in the target.

    Including the target's keys in the same aggregation avoids a second join to find the inserts.
    """
    reports = register.withColumns(
        {"reported_crime_id": rules.crime_id, "date_reported": F.col("reported_date")}
    )
    return (
        union_by_name([reports, target.select(*_MERGE_KEYS)])
        .filter(all_not_null(*_MERGE_KEYS))
        .groupBy(*_MERGE_KEYS)
        .agg(
            F.struct(*status_aggregates()).alias("change"),
            F.bool_or(all_not_null("crime_id")).alias("is_reported"),
            F.bool_or(~all_not_null("crime_id")).alias("is_stored"),
        )
        .filter("is_reported")
    )
