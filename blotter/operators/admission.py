"""Split rows into valid, deduplicated records and rejected records with a rejection reason."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import ColumnOrName, all_of, case_when, all_not_null
from blotter.operators.aggregates import union_by_name, first_per_key
from blotter.operators.ordering import flag_duplicates, get_duplicate_rows
from blotter.runtime import checkpoint_dataframe


@dataclass(frozen=True)
class Admission:
    """Validate master data against ``requirements`` and deduplicate the valid rows by id in ``preference`` order.

    Requirements are keyed by rejection reason; a row gets the reason of the first one that is false or null.
    The first ``id_columns`` columns form the id. Columns with a leading underscore are only used for validation.
    """

    rows: DataFrame
    requirements: Mapping[str, Column]
    preference: Sequence[ColumnOrName]
    id_columns: int = 1
    repeat_reason: str = "repeated_id"
    _ranked: DataFrame | None = None

    def settled(self) -> "Admission":
        """Return a checkpointed copy, so that ``admitted`` and ``rejected`` reuse the same rows and ranking."""
        checkpointed = replace(self, rows=checkpoint_dataframe(self.rows))
        ranked = flag_duplicates(
            checkpointed.candidates, self._id, self.preference, "_is_surplus"
        )
        return replace(checkpointed, _ranked=checkpoint_dataframe(ranked))

    @cached_property
    def candidates(self) -> DataFrame:
        """The rows that pass validation, before deduplication."""
        return self.rows.filter(all_of(self.requirements.values())).select(
            *self._columns
        )

    @property
    def admitted(self) -> DataFrame:
        """The first valid row for each id, in ``preference`` order."""
        if self._ranked is None:
            return first_per_key(self.candidates, self._id, self.preference)
        return self._ranked.filter(~F.col("_is_surplus")).select(*self._columns)

    @property
    def rejected(self) -> DataFrame:
        """The invalid and duplicate rows, with their values unchanged and a ``reason`` column added."""
        reason = case_when(
            (~condition.eqNullSafe(True), name)
            for name, condition in self.requirements.items()
        )
        invalid_df = self.rows.select(*self._columns, reason.alias("reason")).filter(
            all_not_null("reason")
        )
        return union_by_name(
            [
                invalid_df,
                self._runners_up.withColumn("reason", F.lit(self.repeat_reason)),
            ]
        )

    @property
    def _runners_up(self) -> DataFrame:
        if self._ranked is None:
            return get_duplicate_rows(self.candidates, self._id, self.preference)
        return self._ranked.filter("_is_surplus").select(*self._columns)

    @property
    def _id(self) -> list[str]:
        return self._columns[: self.id_columns]

    @property
    def _columns(self) -> list[str]:
        return [name for name in self.rows.columns if not name.startswith("_")]
