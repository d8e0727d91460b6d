"""Resumable merge of a full regional source into the master."""

import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.conditions import recode
from blotter.integration.rules import DEFAULT_RULES, MergeRules, load_rules
from blotter.integration.steps import STANDARD_STEPS, ParentIds, Step, read_source
from blotter.integration.strict import STRICT_STEPS
from blotter.operators.aggregates import union_by_name, row_counts
from blotter.operators.id_sets import count_ids
from blotter.runtime import job
from blotter.sources.inputs import ensure_warehouse_copy
from blotter.sources.police import MASTER_TABLES
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Load, Warehouse

log = logging.getLogger(__name__)

_STEP_TAG = re.compile(r"run\.(?P<run_id>.+)\.attempt\.(?P<attempt>\d+)")


@dataclass(frozen=True)
class IntegrationRun:
    """A single merge of a source into ``master``, which may span multiple attempts.

    Each step's load is tagged with the run ID and attempt number. The tag commits atomically with the rows, so
    the master itself is a durable progress log that is always consistent with the data. The rules and steps are
    pinned before the first load, and later attempts must use the same ones.
    """

    master: Warehouse
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    @classmethod
    def latest(cls, master: Warehouse) -> "IntegrationRun":
        """Return the most recent run that committed to ``master``."""
        for load in reversed(master.history(MASTER_TABLES[0])):
            if tag_match := _STEP_TAG.fullmatch(load.tag):
                return cls(master, tag_match["run_id"])
        raise LookupError(f"no integration has been started in {master.location}")

    def attempt(
        self,
        source_dir: str,
        rules: MergeRules = DEFAULT_RULES,
        steps: Sequence[Step] = STANDARD_STEPS,
    ) -> None:
        """Run the uncommitted steps in order. A failure does not roll back earlier steps.

        A source with missing columns is rejected before any step runs.
        """
        source = read_source(self.master.spark, source_dir, steps)
        self.master.pin(
            f"run.{self.run_id}",
            "\n".join([rules.to_json(), *(step.name for step in steps)]),
        )
        committed = self.attempts()
        tag = f"run.{self.run_id}.attempt.{max(committed.values(), default=0) + 1}"
        log.info("starting %s; already merged: %s", tag, sorted(committed) or "nothing")
        id_cache = ParentIds(self.master)
        for step in steps:
            if step.target.name not in committed:
                step.apply(source, self.master, rules, tag, id_cache)

    def resume(self, source_dir: str) -> None:
        """Start another attempt using the run's original rules and steps."""
        rules_json, *step_names = (self.master.note(f"run.{self.run_id}") or "").split(
            "\n"
        )
        steps_by_name = {step.name: step for step in (*STANDARD_STEPS, *STRICT_STEPS)}
        if not step_names or not steps_by_name.keys() >= set(step_names):
            raise LookupError(
                f"the steps of run {self.run_id} are not known; repeat its call with that run_id"
            )
        self.attempt(
            source_dir,
            MergeRules.from_json(rules_json),
            [steps_by_name[name] for name in step_names],
        )

    def attempts(self) -> dict[str, int]:
        """Map each committed table's name to the number of the attempt that committed it."""
        return {
            spec.name: int(_STEP_TAG.fullmatch(load.tag)["attempt"])
            for spec, load in self._commits().items()
        }

    def added(self) -> dict[TableSpec, DataFrame]:
        """Return the rows appended by each committed step of this run."""
        return {
            spec: self.master.read_loads(spec, [load])
            for spec, load in self._commits().items()
        }

    def before(self) -> dict[TableSpec, DataFrame]:
        """Return the stored rows that predate each committed step of this run."""
        return {
            spec: self.master.read_loads(
                spec,
                [
                    load
                    for load in self.master.loads(spec)
                    if load.number < run_load.number
                ],
            )
            for spec, run_load in self._commits().items()
        }

    def growth(self) -> DataFrame:
        """Report each table's row counts (before, added, after) and the distinct ID count of its first key column."""
        added_rows = self.added()
        empty_df = self.master.spark.range(0)
        added_counts = row_counts(
            rows_added={
                spec.name: added_rows.get(spec, empty_df) for spec in MASTER_TABLES
            }
        )
        current_counts = union_by_name(
            count_ids(self.master.read(spec), spec.primary_key[0]).withColumn(
                "table_name", F.lit(spec.name)
            )
            for spec in MASTER_TABLES
        )
        return current_counts.join(added_counts, "table_name").select(
            "table_name",
            (F.col("rows") - F.col("rows_added")).alias("rows_before"),
            "rows_added",
            F.col("rows").alias("rows_after"),
            F.col("ids").alias("distinct_ids_after"),
        )

    def progress(self) -> DataFrame:
        """Report each step's committing ``attempt`` (null if uncommitted), rows added and current table row count."""
        step_numbers = {
            spec.name: number for number, spec in enumerate(MASTER_TABLES, start=1)
        }
        counts = row_counts(
            rows_added={spec.name: df for spec, df in self.added().items()},
            rows_after={spec.name: self.master.read(spec) for spec in MASTER_TABLES},
        )
        return counts.select(
            recode("table_name", step_numbers).cast("long").alias("step_no"),
            "table_name",
            recode("table_name", self.attempts()).cast("long").alias("attempt"),
            "rows_added",
            "rows_after",
        )

    def _commits(self) -> dict[TableSpec, Load]:
        return {
            spec: load
            for spec in MASTER_TABLES
            for load in self.master.history(spec)
            if (tag_match := _STEP_TAG.fullmatch(load.tag))
            and tag_match["run_id"] == self.run_id
        }


def merge_source(
    spark: SparkSession,
    source_dir: str,
    master_dir: str | None = None,
    run_id: str | None = None,
    rules: MergeRules = DEFAULT_RULES,
    steps: Sequence[Step] = STANDARD_STEPS,
) -> IntegrationRun:
    """Run all eight steps against the master stored at ``master_dir``.

    Missing master tables are first copied from ``source_dir``. Reusing a ``run_id`` resumes that run, and is a
    no-op if it has already completed; without one, every call starts a new run.
    """
    master = ensure_warehouse_copy(spark, source_dir, master_dir, *MASTER_TABLES)
    run = IntegrationRun(master, run_id) if run_id else IntegrationRun(master)
    run.attempt(source_dir, rules, steps)
    return run


@job
def import_master(spark: SparkSession, extract_dir: str, master_dir: str) -> DataFrame:
    """Initialize the master from extracts stored separately from the source's, and report its row counts."""
    master = ensure_warehouse_copy(spark, extract_dir, master_dir, *MASTER_TABLES)
    return row_counts(
        row_count={spec.name: master.read(spec) for spec in MASTER_TABLES}
    )


@job
def run_integration(
    spark: SparkSession,
    source_dir: str,
    master_dir: str | None = None,
    run_id: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Merge the regional source into the master, parent tables first, and report each table's growth."""
    return merge_source(
        spark, source_dir, master_dir, run_id, load_rules(rules_file)
    ).growth()


@job
def run_strict_integration(
    spark: SparkSession,
    source_dir: str,
    master_dir: str | None = None,
    run_id: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Merge the source idempotently, inserting each entity only once, and report each table's growth."""
    return merge_source(
        spark, source_dir, master_dir, run_id, load_rules(rules_file), STRICT_STEPS
    ).growth()


@job
def finish_integration(
    spark: SparkSession, source_dir: str, master_dir: str
) -> DataFrame:
    """Resume the latest merge with its original rules and steps, without reinserting committed rows."""
    run = IntegrationRun.latest(Warehouse(spark, master_dir))
    run.resume(source_dir)
    return run.progress()


@job
def rerun_integration(
    spark: SparkSession, source_dir: str, master_dir: str | None = None
) -> DataFrame:
    """Merge the same source twice to count the rows with null match keys that a naive restart would duplicate."""
    first_run = merge_source(spark, source_dir, master_dir)
    second_run = merge_source(spark, source_dir, first_run.master.location)
    counts = row_counts(
        rows_before={spec.name: df for spec, df in first_run.before().items()},
        added_first={spec.name: df for spec, df in first_run.added().items()},
        added_second={spec.name: df for spec, df in second_run.added().items()},
    )
    rows_after = F.col("rows_before") + F.col("added_first") + F.col("added_second")
    return counts.select(
        "table_name", "added_first", "added_second", rows_after.alias("rows_after")
    )
