"""Table specifications: schemas and constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


class ColumnError(ValueError):
    """Raised when input columns do not match the table's declared schema."""


class MissingColumnsError(ColumnError):
    """Raised for missing ``columns``, listed as ``table.column``. Reading them as nulls would hide data loss."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(set(columns))
        super().__init__(f"missing columns: {', '.join(self.columns)}")


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values should reference the single-column primary key of ``parent``."""

    column: str
    parent: TableSpec

    @property
    def parent_key(self) -> str:
        (key,) = self.parent.primary_key
        return key


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema and constraints of a flat table. Only checked loads enforce the constraints.

    If ``sort_by`` is set, each file is sorted by that column, so filters on it can skip out-of-range pages.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: str | None = None
    sort_by: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame) -> TableSpec:
        """Create a spec with the schema of ``df`` and no constraints."""
        return cls(name, dict(df.dtypes))

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def require_columns(self, actual_columns: Iterable[str]) -> None:
        """Raise if any declared column is missing from ``actual_columns`` (case-insensitive)."""
        lowercase_names = {name.lower() for name in actual_columns}
        if missing := [
            f"{self.name}.{name}"
            for name in self.columns
            if name.lower() not in lowercase_names
        ]:
            raise MissingColumnsError(missing)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns of ``df``, ignoring name case, column order and extra columns."""
        self.require_columns(df.columns)
        return self._typed(df, {name.lower(): name for name in df.columns})

    def by_position(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Map the columns of ``df`` to ``columns`` by position, filling the other declared columns with nulls."""
        target_cols = [name.lower() for name in columns]
        if unknown := sorted(
            set(target_cols) - {name.lower() for name in self.columns}
        ):
            raise ColumnError(f"{self.name} has no column {', '.join(unknown)}")
        if duplicates := sorted(
            {name for name in target_cols if target_cols.count(name) > 1}
        ):
            raise ColumnError(
                f"the list for {self.name} repeats {', '.join(duplicates)}"
            )
        if len(target_cols) != len(df.columns):
            raise ColumnError(
                f"the list for {self.name} has {len(target_cols)} columns for {len(df.columns)} values"
            )
        return self._typed(
            df.toDF(*target_cols), dict(zip(target_cols, target_cols, strict=True))
        )

    def _typed(self, df: DataFrame, col_map: Mapping[str, str]) -> DataFrame:
        exprs = {
            name: f"`{col_map[name.lower()]}`" if name.lower() in col_map else "NULL"
            for name in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
        )
