"""Tests for warehouse tables: atomic writes, idempotent appends, partitioning and constraint validation."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from blotter.sources import loading
from blotter.sources.inputs import read_table, ensure_warehouse_copy
from blotter.sources.police import AREA
from blotter.sources.spec import ColumnError, MissingColumnsError, TableSpec
from blotter.sources.warehouse import MissingTableError, Warehouse
from tests.support import (
    SimulatedJobFailure,
    bag,
    hash_parquet_files,
    make_df,
    stopping_at,
)

NOTES = TableSpec(
    "notes", {"id": "bigint", "text": "string"}, primary_key=("id",), widths={"text": 3}
)
NOTES_PARTITIONED_BY_TEXT = replace(NOTES, name="by_text", partition_by="text")


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES, rows)


def test_created_table_is_empty_with_declared_schema(warehouse):
    warehouse.create(NOTES)
    assert warehouse.read(NOTES).dtypes == list(NOTES.columns.items())
    assert warehouse.read(NOTES).isEmpty()


def test_append_conforms_rows_to_table_schema(spark, warehouse):
    warehouse.append(
        NOTES, make_df(spark, "other string, TEXT string, Id int", [("x", "a", 1)])
    )
    assert bag(warehouse.read(NOTES)) == bag([(1, "a")])


def test_append_rejects_missing_columns(spark, warehouse):
    with pytest.raises(MissingColumnsError, match="notes.text"):
        warehouse.append(NOTES, make_df(spark, "other string, id int", [("x", 1)]))
    assert not warehouse.exists(NOTES)


def test_insert_maps_by_position_and_leaves_unlisted_columns_null(spark, warehouse):
    warehouse.insert(
        NOTES, ["TEXT", "id"], make_df(spark, "id string, text int", [("", 1)])
    )
    warehouse.insert(NOTES, ["Id"], make_df(spark, "text int", [(2,)]))
    assert bag(warehouse.read(NOTES)) == bag([(1, ""), (2, None)])


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["id", "note"], "no column note"),
        (["id", "ID"], "repeats id"),
        (["id"], "2 values"),
    ],
)
def test_invalid_column_list_fails_only_its_own_batch(
    warehouse, notes, columns, complaint
):
    with pytest.raises(ColumnError, match=complaint):
        warehouse.insert(NOTES, columns, notes((1, "a")))
    batches = [(columns, notes((1, "a"))), (["id", "text"], notes((2, "b")))]
    assert bag(loading.insert_batches(warehouse, NOTES, batches)) == bag([(2, "b")])


def test_overwriting_table_from_itself_preserves_earlier_snapshot(warehouse, notes):
    snapshot_df = warehouse.replace(NOTES, notes((1, "a")))
    warehouse.replace(NOTES, snapshot_df.withColumn("id", F.col("id") + 1))
    assert bag(warehouse.read(NOTES)) == bag([(2, "a")])
    assert bag(snapshot_df) == bag([(1, "a")])


@pytest.mark.parametrize("write", [Warehouse.append, Warehouse.replace])
def test_write_is_atomic_and_retries_are_idempotent(warehouse, notes, write):
    warehouse.replace(NOTES, notes((1, "a")))
    with stopping_at(NOTES.name), pytest.raises(SimulatedJobFailure):
        write(warehouse, NOTES, notes((2, "b")), "batch.1")
    assert bag(warehouse.read(NOTES)) == bag([(1, "a")])
    for _ in range(2):
        assert bag(write(warehouse, NOTES, notes((2, "b")), "batch.1")) == bag(
            [(2, "b")]
        )
    assert bag(warehouse.read(NOTES))[2, "b"] == 1


def test_load_tag_survives_compaction_but_not_drop(warehouse, notes):
    warehouse.append(NOTES, notes((1, "a")), "batch.1")
    warehouse.replace(NOTES, warehouse.read(NOTES))
    assert warehouse.has_load(NOTES, "batch.1")
    warehouse.drop(NOTES)
    assert not warehouse.has_load(NOTES, "batch.1")


def test_append_rejects_path_traversal_in_tag(warehouse, notes):
    with pytest.raises(ValueError, match="tag"):
        warehouse.append(NOTES, notes(), "../elsewhere")


def test_drop_hides_table_without_deleting_files(warehouse, notes):
    warehouse.replace(NOTES, notes((1, "a")))
    file_hashes = hash_parquet_files(warehouse.location)
    warehouse.drop(NOTES, NOTES_PARTITIONED_BY_TEXT)
    with pytest.raises(MissingTableError):
        warehouse.read(NOTES)
    assert warehouse.table_names() == []
    assert file_hashes.items() <= hash_parquet_files(warehouse.location).items()


def test_obsolete_paths_lists_only_unreferenced_loads(warehouse, notes):
    def get_obsolete_names():
        return [Path(path).name for path in warehouse.obsolete_paths(NOTES)]

    warehouse.replace(NOTES, notes((1, "a")))
    warehouse.append(NOTES, notes((2, "b")))
    assert get_obsolete_names() == []
    warehouse.replace(NOTES, warehouse.read(NOTES))
    assert get_obsolete_names() == ["000001-replace", "000002-append"]
    warehouse.drop(NOTES)
    assert get_obsolete_names() == ["000001-replace", "000002-append", "000003-replace"]


def test_only_the_given_partitions_are_replaced(warehouse, notes):
    warehouse.replace(NOTES_PARTITIONED_BY_TEXT, notes((1, "a"), (2, "b/*"), (3, None)))
    warehouse.append(NOTES_PARTITIONED_BY_TEXT, notes((4, "a"), (5, "b/*")))
    warehouse.replace_partitions(NOTES_PARTITIONED_BY_TEXT, notes((6, "a"), (7, "c")))
    assert bag(warehouse.read(NOTES_PARTITIONED_BY_TEXT)) == bag(
        [(6, "a"), (2, "b/*"), (5, "b/*"), (3, None), (7, "c")]
    )


def test_views_expose_tables_to_spark_sql(spark, warehouse, notes):
    warehouse.replace(NOTES, notes((1, "a")))
    warehouse.replace(NOTES_PARTITIONED_BY_TEXT, notes((2, "a"), (3, "b")))
    warehouse.create(unused := replace(NOTES_PARTITIONED_BY_TEXT, name="unused"))
    warehouse.create_views([NOTES, NOTES_PARTITIONED_BY_TEXT, unused], "test_")
    assert bag(
        spark.sql("SELECT * FROM test_notes JOIN test_by_text USING (text)")
    ) == bag([("a", 1, 2)])
    assert spark.table("test_unused").columns == list(NOTES.columns)


@pytest.mark.parametrize("rows", [[(2, "b"), (2, "b")], [(None, "b")], [(2, "long")]])
def test_load_with_constraint_violation_writes_nothing(warehouse, notes, rows):
    loading.load_checked(warehouse, NOTES, notes((1, "a")))
    file_hashes = hash_parquet_files(warehouse.location)
    with pytest.raises(loading.ConstraintError):
        loading.load_checked(warehouse, NOTES, notes(*rows))
    assert hash_parquet_files(warehouse.location) == file_hashes


def test_append_checked_rejects_existing_keys_but_allows_replay(warehouse, notes):
    warehouse.replace(NOTES, notes((1, "a")))
    with pytest.raises(loading.ConstraintError):
        loading.append_checked(warehouse, NOTES, notes((1, "b"), (2, "b")))
    for _ in range(2):
        loading.append_checked(warehouse, NOTES, notes((2, "b")), "batch.1")
    assert bag(warehouse.read(NOTES)) == bag([(1, "a"), (2, "b")])


def test_insert_missing_compares_against_pre_insert_snapshot(warehouse, notes):
    warehouse.replace(NOTES, notes((1, "a")))
    inserted_df = loading.insert_missing(
        warehouse, NOTES, notes((1, "b"), (2, "b"), (2, "c")), "id"
    )
    assert bag(inserted_df) == bag([(2, "b"), (2, "c")])
    assert warehouse.read(NOTES).count() == 3


def test_warehouse_copy_preserves_appends_and_is_readable_as_extract(
    spark, hostile_dir, out_dir
):
    ensure_warehouse_copy(spark, hostile_dir, out_dir, AREA).append(
        AREA, make_df(spark, AREA, [(99, "Fens")])
    )
    ensure_warehouse_copy(spark, hostile_dir, out_dir, AREA)
    assert bag(read_table(spark, out_dir, AREA)) == bag(
        read_table(spark, hostile_dir, AREA)
    ) + bag([(99, "Fens")])
