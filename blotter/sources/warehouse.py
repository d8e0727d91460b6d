"""Parquet table storage with atomic writes that are safe to retry.

Every write is a plain Parquet write to a new numbered directory, called a *load*::

    <location>/pl_witness/000001-replace/
    <location>/pl_witness/000002-append-<tag>/

A load is committed once Spark writes its ``_SUCCESS`` marker, so a partial write leaves the table unchanged.
A table consists of its latest replace load and all later loads. Files are never modified or deleted, so a
DataFrame is a snapshot of the table at read time. Concurrent writes to the same table are not supported.
"""

import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.runtime import get_java_class, new_scratch_path
from blotter.sources.spec import TableSpec

log = logging.getLogger(__name__)

APPEND = "append"
REPLACE = "replace"
PATCH = "patch"
DROP = "drop"
_LOAD_FOLDER = re.compile(rf"(\d+)-({APPEND}|{REPLACE}|{PATCH}|{DROP})(?:-([\w.-]+))?")
_PARTITION = "part"

CODEC_SETTING = "spark.sql.parquet.compression.codec"
# Loads accumulate, so use stronger compression than Spark's default unless the session configures a codec.
DEFAULT_CODEC = "zstd"


class MissingTableError(LookupError):
    """Raised when a table was never created or has been dropped."""


@dataclass(frozen=True)
class Load:
    """A single write to a table. ``tag`` is the idempotency key of its unit of work, such as a micro-batch."""

    number: int
    kind: str
    tag: str
    path: str


class Warehouse:
    """A set of tables under one location on any Hadoop file system. Defaults to a new scratch location."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or new_scratch_path(spark)).rstrip("/")
        self._path = get_java_class(spark, "org.apache.hadoop.fs.Path")
        self._files = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def master(self) -> "Warehouse":
        """The master layer's warehouse, for pipelines that store all three layers under one location."""
        return Warehouse(self.spark, f"{self.location}/master")

    @property
    def mart(self) -> "Warehouse":
        """The mart layer's warehouse, kept separate because five of its table names collide with the star's."""
        return Warehouse(self.spark, f"{self.location}/mart")

    @property
    def star(self) -> "Warehouse":
        """The star layer's warehouse."""
        return Warehouse(self.spark, f"{self.location}/star")

    def exists(self, spec: TableSpec) -> bool:
        """Return whether the table has been written and not dropped since."""
        return any(self._committed(spec))

    def table_names(self) -> list[str]:
        """Return the sorted names of all existing tables."""
        return sorted(
            name
            for name in self._list(self.location)
            if self.exists(TableSpec(name, {}))
        )

    def has_load(self, spec: TableSpec, tag: str) -> bool:
        """Return whether the table has a committed load with the given ``tag``."""
        return self._tagged(spec, self._started(spec), tag) is not None

    def loads(self, spec: TableSpec) -> list[Load]:
        """Return the loads in the table's current snapshot, oldest first."""
        active_loads = []
        for load in self._committed(spec):
            active_loads.append(load)
            if load.kind == REPLACE:
                break
        return active_loads[::-1]

    def history(self, spec: TableSpec) -> list[Load]:
        """Return all committed loads since the last drop, including superseded ones, oldest first."""
        return list(self._committed(spec))[::-1]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current snapshot."""
        loads = self.loads(spec)
        if not loads:
            raise MissingTableError(f"no table {spec.name} in {self.location}")
        return self.read_loads(spec, loads)

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        """Read the table's current snapshot, or return an empty DataFrame if the table does not exist."""
        return self.read_loads(spec, self.loads(spec))

    def read_loads(self, spec: TableSpec, loads: Iterable[Load]) -> DataFrame:
        """Read the given loads, which must be ordered oldest first."""
        paths = (
            self._partition_paths(loads)
            if spec.partition_by
            else [load.path for load in loads]
        )
        return (
            self.spark.read.schema(spec.schema).parquet(*paths)
            if paths
            else self._no_rows(spec)
        )

    def create_views(self, specs: Iterable[TableSpec], prefix: str = "") -> None:
        """Register each table's current snapshot as a temporary view named ``<prefix><table name>``."""
        for spec in specs:
            self.read(spec).createOrReplaceTempView(prefix + spec.name)

    def create(self, spec: TableSpec) -> DataFrame:
        """Create an empty table with the declared schema, replacing any existing contents."""
        return self.replace(spec, self._no_rows(spec))

    def replace(self, spec: TableSpec, rows: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table and return the written rows. ``rows`` may be derived from the same table."""
        return self._write(spec, rows, REPLACE, tag)

    def append(self, spec: TableSpec, rows: DataFrame, tag: str = "") -> DataFrame:
        """Append ``rows`` and return the written rows. The write is skipped if ``tag`` is already committed."""
        return self._write(spec, rows, APPEND, tag)

    def insert(
        self, spec: TableSpec, columns: Sequence[str], rows: DataFrame, tag: str = ""
    ) -> DataFrame:
        """Append ``rows``, mapped to ``columns`` by position as in SQL ``INSERT``. Unlisted columns are null."""
        return self.append(spec, spec.by_position(rows, columns), tag)

    def replace_partitions(
        self, spec: TableSpec, rows: DataFrame, tag: str = ""
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        if not spec.partition_by:
            raise ValueError(f"{spec.name} is not partitioned")
        return self._write(spec, rows, PATCH, tag)

    def drop(self, *specs: TableSpec) -> None:
        """Drop the tables in the given order, ignoring any that do not exist."""
        for spec in specs:
            if self.exists(spec):
                self._write(spec, self._no_rows(spec), DROP, "")

    def obsolete_paths(self, spec: TableSpec) -> list[str]:
        """Return the load directories that predate the last replace or drop, for retention cleanup.

        Delete them only when no job is running or waiting to resume, since this also deletes their idempotency tags.
        """
        all_loads = self._started(spec)
        reset_loads = (
            load
            for load in reversed(all_loads)
            if load.kind in (REPLACE, DROP) and self._is_committed(load)
        )
        latest_reset = next(reset_loads, None)
        return [
            load.path
            for load in all_loads
            if latest_reset and load.number < latest_reset.number
        ]

    def note(self, name: str) -> str | None:
        """Return the settings saved by ``pin`` under ``name``, or None if there are none."""
        path = self._path(f"{self.location}/_notes/{name}")
        if not self._files.exists(path):
            return None
        with closing(self._files.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def pin(self, name: str, settings: str) -> None:
        """Save a run's initial settings under ``name``, and raise ValueError if a later call passes different ones."""
        if not re.fullmatch(r"\w[\w.-]*", name):
            raise ValueError(
                f"a name may hold only letters, digits, '_', '.' and '-': {name!r}"
            )
        if self.note(name) is None:
            temp_path = self._path(f"{self.location}/_notes/_{uuid.uuid4().hex}")
            with closing(self._files.create(temp_path)) as stream:
                stream.write(settings.encode())
            self._files.rename(temp_path, self._path(f"{self.location}/_notes/{name}"))
        if (saved_settings := self.note(name)) != settings:
            raise ValueError(
                f"{name} in {self.location} was begun with other settings: {saved_settings}"
            )

    def _write(
        self, spec: TableSpec, rows: DataFrame, kind: str, tag: str
    ) -> DataFrame:
        all_loads = self._started(spec)
        if existing_load := self._tagged(spec, all_loads, tag):
            log.info("%s is already committed", existing_load.path)
            return self.read_loads(spec, [existing_load])

        load_number = all_loads[-1].number + 1 if all_loads else 1
        dir_name = f"{load_number:06d}-{kind}" + (f"-{tag}" if tag else "")
        if not _LOAD_FOLDER.fullmatch(dir_name):
            raise ValueError(
                f"a tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        load = Load(load_number, kind, tag, f"{self.location}/{spec.name}/{dir_name}")
        self._save(spec, spec.conform(rows), load.path)
        log.info("committed %s", load.path)
        return self.read_loads(spec, [load])

    def _save(self, spec: TableSpec, rows: DataFrame, path: str) -> None:
        writer = (
            rows.sortWithinPartitions(spec.sort_by) if spec.sort_by else rows
        ).write
        if spec.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rows = rows.withColumn(_PARTITION, F.col(spec.partition_by)).hint(
                "rebalance", _PARTITION
            )
            writer = rows.write.partitionBy(_PARTITION)
        codec = self.spark.conf.get(CODEC_SETTING, None) or DEFAULT_CODEC
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path, compression=codec)

    def _no_rows(self, spec: TableSpec) -> DataFrame:
        return spec.by_position(self.spark.range(1).select().filter(F.lit(False)), [])

    def _started(self, spec: TableSpec) -> list[Load]:
        """List all loads, committed or not, oldest first."""
        table_path = f"{self.location}/{spec.name}"
        matches = filter(None, map(_LOAD_FOLDER.fullmatch, self._list(table_path)))
        loads = (
            Load(int(match[1]), match[2], match[3] or "", f"{table_path}/{match[0]}")
            for match in matches
        )
        return sorted(loads, key=lambda load: load.number)

    def _committed(self, spec: TableSpec) -> Iterator[Load]:
        """Yield the committed loads since the last drop, newest first."""
        for load in filter(self._is_committed, reversed(self._started(spec))):
            if load.kind == DROP:
                return
            yield load

    def _tagged(self, spec: TableSpec, all_loads: list[Load], tag: str) -> Load | None:
        """Return the committed load with ``tag``, if any. A new tag is detected from directory names alone."""
        if not tag or all(load.tag != tag for load in all_loads):
            return None
        return next((load for load in self._committed(spec) if load.tag == tag), None)

    def _partition_paths(self, loads: Iterable[Load]) -> list[str]:
        paths_by_partition: dict[str, list[str]] = {}
        for load in loads:
            for name in self._list(load.path):
                if name.startswith(f"{_PARTITION}="):
                    retained_paths = (
                        [] if load.kind == PATCH else paths_by_partition.get(name, [])
                    )
                    paths_by_partition[name] = [*retained_paths, f"{load.path}/{name}"]
        return [
            path
            for partition_paths in paths_by_partition.values()
            for path in partition_paths
        ]

    def _is_committed(self, load: Load) -> bool:
        return self._files.exists(self._path(f"{load.path}/_SUCCESS"))

    def _list(self, directory: str) -> list[str]:
        path = self._path(directory)
        entries = self._files.listStatus(path) if self._files.exists(path) else []
        return [entry.getPath().getName() for entry in entries]
