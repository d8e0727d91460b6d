"""Enforce primary and foreign key constraints, quarantining invalid rows instead of dropping them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import all_of, all_not_null
from blotter.operators.admission import Admission
from blotter.operators.aggregates import union_by_name, row_counts
from blotter.operators.joins import lookup
from blotter.sources.loading import replace_tables
from blotter.sources.police import TEXT
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse

# Listed in evaluation order. "lost_parent" means the parent row is in the input but was itself quarantined.
QUARANTINE_REASONS = ("missing_key", "unknown_parent", "lost_parent", "repeated_key")


def get_quarantine_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the quarantine table, which stores complete rejected rows with their ``reason``."""
    return TableSpec(f"{spec.name}_quarantine", {**spec.columns, "reason": TEXT})


def enforce_keys(
    tables: Mapping[TableSpec, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Write and count each table's valid and quarantined rows. Parent tables must precede their child tables."""
    for spec in tables:
        validated = _resolve_foreign_keys(spec, tables, warehouse).settled()
        replace_tables(
            warehouse,
            {spec: validated.admitted, get_quarantine_spec(spec): validated.rejected},
        )

    quarantined = union_by_name(
        warehouse.read(get_quarantine_spec(spec)).select(
            F.lit(spec.name).alias("table_name"), "reason"
        )
        for spec in tables
    )
    counts = row_counts(
        rows_given={spec.name: df for spec, df in tables.items()},
        rows_kept={spec.name: warehouse.read(spec) for spec in tables},
    )
    reason_counts = (
        quarantined.groupBy("table_name")
        .pivot("reason", list(QUARANTINE_REASONS))
        .count()
    )
    return (
        counts.join(reason_counts, "table_name", "left")
        .select("table_name", "rows_given", *QUARANTINE_REASONS, "rows_kept")
        .fillna(0)
    )


def _resolve_foreign_keys(
    spec: TableSpec, tables: Mapping[TableSpec, DataFrame], warehouse: Warehouse
) -> Admission:
    """Look up each foreign key once, flagging it true if the parent is valid, false if quarantined, null if missing."""
    df, fk_checks = tables[spec], []
    for fk in spec.foreign_keys:
        flag_col = f"_{fk.column}"
        input_keys, valid_keys = (
            parent_df.select(fk.parent_key)
            for parent_df in (tables[fk.parent], warehouse.read(fk.parent))
        )
        parent_flags = input_keys.withColumn(flag_col, F.lit(False)).union(
            valid_keys.withColumn(flag_col, F.lit(True))
        )
        parent_flags = parent_flags.groupBy(fk.parent_key).agg(
            F.max(flag_col).alias(flag_col)
        )
        df = lookup(df, parent_flags, {fk.column: fk.parent_key})
        fk_checks.append(F.col(fk.column).isNull() | F.col(flag_col))
    conditions = (
        all_not_null(*spec.primary_key),
        all_not_null(*fk_checks),
        all_of(fk_checks),
    )
    rules = dict(zip(QUARANTINE_REASONS, conditions, strict=False))
    return Admission(
        df,
        rules,
        list(spec.columns),
        len(spec.primary_key),
        repeat_reason=QUARANTINE_REASONS[-1],
    )
