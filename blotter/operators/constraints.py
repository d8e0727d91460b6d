"""Integrity checks. Parquet does not enforce constraints, so each check is a query that returns the violations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import any_of, concat_matching_names, all_not_null
from blotter.operators import id_sets
from blotter.operators.aggregates import union_by_name, count_by, distinct_values
from blotter.sources.spec import TableSpec


@dataclass(frozen=True)
class ViolationCounts:
    """The input row count of a table load and the number of violations per constraint type."""

    offered_rows: int = 0
    key_violations: int = 0
    required_violations: int = 0
    fit_violations: int = 0
    parent_violations: int = 0

    @property
    def violations(self) -> int:
        return (
            self.key_violations
            + self.required_violations
            + self.fit_violations
            + self.parent_violations
        )

    @property
    def refused(self) -> bool:
        """Whether the load is rejected. Loads are all or nothing, so one violation rejects every row."""
        return self.violations > 0

    @property
    def accepted_rows(self) -> int:
        return 0 if self.refused else self.offered_rows


def check_primary_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each key that contains a null or is duplicated, with its ``problem`` and ``row_count``."""
    problem = F.when(all_not_null(*columns), "repeated_key").otherwise("null_key")
    invalid_keys = count_by(df, columns, "row_count").filter(
        ~all_not_null(*columns) | (F.col("row_count") > 1)
    )
    return invalid_keys.select(*columns, problem.alias("problem"), "row_count")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in ``missing_columns``."""
    missing = concat_matching_names({name: F.col(name).isNull() for name in columns})
    return df.filter(~all_not_null(*columns)).withColumn("missing_columns", missing)


def check_foreign_key(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key value that has no parent row as ``missing_id``, with its ``row_count``."""
    key_counts = count_by(
        child.filter(all_not_null(foreign_key)),
        [F.col(foreign_key).alias("missing_id")],
        "row_count",
    )
    return key_counts.join(
        distinct_values(parent, parent_key).toDF("missing_id"),
        "missing_id",
        "left_anti",
    )


def check_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows that violate a declared type or width, listing the affected columns in ``bad_columns``."""
    violations = type_violation_conditions(spec)
    return df.filter(any_of(violations.values())).withColumn(
        "bad_columns", concat_matching_names(violations)
    )


def type_violation_conditions(spec: TableSpec) -> dict[str, Column]:
    """Build a condition per declared column that is true if its value cannot be cast or exceeds the width."""
    violations = {
        name: F.col(name).try_cast(data_type).isNull()
        for name, data_type in spec.columns.items()
    }
    for name, width in spec.widths.items():
        violations[name] |= F.length(name) > width
    return {
        name: F.col(name).isNotNull() & violation
        for name, violation in violations.items()
    }


def inspect_rows(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame] | None = None
) -> ViolationCounts:
    """Validate ``df`` against every constraint in ``spec`` and return the violation counts.

    ``parents`` maps table names to the tables referenced by foreign keys. Valid data needs one Spark action.
    Exact per-key counts are only computed if that precheck finds a primary or foreign key violation.
    """
    references = [
        (fk.column, parents[fk.parent.name], fk.parent_key) for fk in spec.foreign_keys
    ]
    prechecks = [
        _precheck_rows(df, spec),
        *(_precheck_foreign_key(df, *reference) for reference in references),
    ]
    counts = ViolationCounts(**_sum_counts(prechecks))
    if counts.key_violations:
        invalid_keys = check_primary_key(df, spec.primary_key)
        counts = replace(
            counts,
            **_sum_counts(
                [invalid_keys.select(F.col("row_count").alias("key_violations"))]
            )
        )
    if counts.parent_violations:
        orphan_counts = (
            check_foreign_key(df, *reference).select("row_count")
            for reference in references
        )
        counts = replace(
            counts,
            **_sum_counts(
                [count_df.toDF("parent_violations") for count_df in orphan_counts]
            )
        )
    return counts


def _precheck_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute partial ``ViolationCounts``, where ``key_violations`` only indicates whether any exist."""
    key = spec.primary_key
    if id_sets.is_bigint_key(df, key):
        grouped = df.groupBy(id_sets.block_index(*key))
        distinct_count = id_sets.count_ids_in_block(*key)
    else:
        grouped = df.groupBy(*key)
        distinct_count = all_not_null(*key).cast("int") if key else F.count("*")
    return grouped.agg(
        F.count("*").alias("offered_rows"),
        (F.count("*") - distinct_count).alias("key_violations"),
        F.count_if(~all_not_null(*spec.required)).alias("required_violations"),
        F.count_if(any_of(type_violation_conditions(spec).values())).alias(
            "fit_violations"
        ),
    ).drop(id_sets.BLOCK, *key)


def _precheck_foreign_key(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Compute partial ``ViolationCounts``, where ``parent_violations`` only indicates whether any exist."""
    if id_sets.is_bigint_key(child, [foreign_key]) and id_sets.is_bigint_key(
        parent, [parent_key]
    ):
        missing = id_sets.difference(
            id_sets.build_id_set(child, foreign_key),
            id_sets.build_id_set(parent, parent_key),
        )
    else:
        missing = check_foreign_key(child, foreign_key, parent, parent_key)
    return missing.select(F.lit(1).alias("parent_violations"))


def _sum_counts(partial_counts: Sequence[DataFrame]) -> dict[str, int]:
    counts = union_by_name(partial_counts)
    return (
        counts.agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns)
        )
        .first()
        .asDict()
    )
