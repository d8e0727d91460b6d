"""Warehouse load strategies: concurrent loads, constraint-checked loads and insert-only merges."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from blotter.operators.aggregates import union_by_name
from blotter.operators.constraints import ViolationCounts, inspect_rows
from blotter.operators.joins import JoinKeys, anti_join, semi_join
from blotter.operators.narrowing import narrow_to
from blotter.runtime import run_concurrently
from blotter.sources.spec import ColumnError, TableSpec
from blotter.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """Raised when incoming rows violate the target table's constraints."""

    def __init__(self, spec: TableSpec, violations: ViolationCounts):
        super().__init__(f"load of {spec.name} refused: {violations}")
        self.findings = violations


def replace_tables(warehouse: Warehouse, tables: Mapping[TableSpec, DataFrame]) -> None:
    """Overwrite multiple independent tables concurrently."""
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.replace, spec, rows) for spec, rows in tables.items()],
    )


def load_checked(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, tag: str = ""
) -> ViolationCounts:
    """Overwrite the table with ``rows`` if they satisfy all its constraints; otherwise raise without writing.

    Foreign keys are validated against parent tables in the same warehouse. ``rows`` is evaluated for validation
    and again for the write, so checkpoint it first if it is expensive to compute.
    """
    parents = {fk.parent.name: warehouse.read(fk.parent) for fk in spec.foreign_keys}
    violations = _require_valid(spec, rows, parents)
    warehouse.replace(spec, rows, tag)
    return violations


def append_checked(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, tag: str = ""
) -> DataFrame:
    """Append and return ``rows``, or raise if doing so would violate the table's constraints.

    Scans of the table and its parents are pruned using the incoming keys.
    """

    def read_pruned_parent(parent: TableSpec) -> DataFrame:
        fk_values = union_by_name(
            rows.select(fk.column).toDF("key")
            for fk in spec.foreign_keys
            if fk.parent is parent
        )
        return narrow_to(
            warehouse.read(parent), fk_values, {"key": parent.primary_key[0]}
        )

    if not warehouse.has_load(spec, tag):
        existing_rows = narrow_to(warehouse.read(spec), rows, spec.primary_key)
        conflicting_rows = semi_join(existing_rows, rows, spec.primary_key)
        parents = {
            fk.parent.name: read_pruned_parent(fk.parent) for fk in spec.foreign_keys
        }
        _require_valid(
            spec, union_by_name([spec.conform(rows), conflicting_rows]), parents
        )
    return warehouse.append(spec, rows, tag)


def load_or_leave_empty(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame
) -> ViolationCounts:
    """Run ``load_checked``, but on a constraint violation log it and leave the table empty instead of raising."""
    try:
        return load_checked(warehouse, spec, rows)
    except ConstraintError as error:
        log.warning("%s", error)
        warehouse.create(spec)
        return error.findings


def build_tables(
    warehouse: Warehouse,
    builders: Mapping[TableSpec, Callable[[], DataFrame]],
    load: Callable[[Warehouse, TableSpec, DataFrame], ViolationCounts] = load_checked,
) -> dict[TableSpec, ViolationCounts]:
    """Build, validate and load independent tables concurrently, and return the violation counts for each."""

    def build_and_load(spec: TableSpec) -> ViolationCounts:
        return load(warehouse, spec, builders[spec]())

    violations = run_concurrently(
        warehouse.spark, [partial(build_and_load, spec) for spec in builders]
    )
    return dict(zip(builders, violations, strict=True))


def insert_missing(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    join_keys: JoinKeys,
    null_safe: bool = False,
) -> DataFrame:
    """Run an insert-only merge: append and return the rows that match no pre-existing row on ``join_keys``."""
    return warehouse.append(
        spec, anti_join(rows, warehouse.read(spec), join_keys, null_safe)
    )


def insert_batches(
    warehouse: Warehouse,
    spec: TableSpec,
    batches: Iterable[tuple[Sequence[str], DataFrame]],
) -> DataFrame:
    """Insert each ``(columns, rows)`` batch in order and return the table.

    A batch with an invalid column list is skipped and its error logged; the remaining batches still run.
    """
    for columns, rows in batches:
        try:
            warehouse.insert(spec, columns, rows)
        except ColumnError as error:
            log.warning("load refused: %s", error)
    return warehouse.read(spec)


def _require_valid(
    spec: TableSpec, rows: DataFrame, parents: Mapping[str, DataFrame]
) -> ViolationCounts:
    violations = inspect_rows(rows, spec, parents)
    if violations.refused:
        raise ConstraintError(spec, violations)
    return violations
