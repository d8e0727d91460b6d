"""Tests that joins handle null and duplicate keys and let Spark split skewed partitions."""

import pytest
from pyspark.sql import functions as F

from blotter.operators import joins
from tests.support import bag, make_df, get_physical_plan


@pytest.fixture(params=["long", "string"])
def sides(request, spark):
    """Return left and right DataFrames with a numeric or string join key, since each type is filtered differently."""
    left_df = make_df(
        spark, "k long, a string", [(1, "x"), (1, "x"), (2, "y"), (None, "z")]
    )
    right_df = make_df(spark, "k long, b long", [(1, 20), (1, 10), (3, 30), (None, 40)])
    return [
        df.withColumn("k", F.col("k").cast(request.param)) for df in (left_df, right_df)
    ]


def test_inner_join_returns_all_matches_and_drops_null_keys(sides):
    assert bag(joins.inner_join(*sides, "k").drop("k")) == bag(
        [("x", 10), ("x", 20)] * 2
    )


def test_left_join_keeps_unmatched_rows(sides):
    assert bag(joins.left_join(*sides, "k").drop("k")) == bag(
        [("x", 10), ("x", 20)] * 2 + [("y", None), ("z", None)]
    )


def test_lookup_returns_minimum_match_and_preserves_row_count(sides):
    result_df = joins.lookup_or_default(*sides, "k", "b", default=0).drop("k")
    assert bag(result_df) == bag([("x", 10), ("x", 10), ("y", 0), ("z", 0)])


@pytest.mark.parametrize(
    ("join", "null_safe", "kept"),
    [
        (joins.semi_join, False, "xx"),
        (joins.semi_join, True, "xxz"),
        (joins.anti_join, False, "yz"),
        (joins.anti_join, True, "y"),
    ],
)
def test_null_keys_match_only_when_null_safe(sides, join, null_safe, kept):
    assert bag(join(*sides, "k", null_safe).drop("k")) == bag(list(zip(kept)))


def test_composite_key_must_match_within_single_row(spark):
    source_df = make_df(spark, "a long, b long", [(1, 2), (1, 4), (1, None)])
    target_df = make_df(spark, "x long, y long", [(1, 2), (3, 4), (1, None)])
    assert bag(joins.anti_join(source_df, target_df, {"a": "x", "b": "y"})) == bag(
        [(1, 4), (1, None)]
    )


@pytest.mark.parametrize(
    ("target", "kept"), [([1], [2]), ([1, None], []), ([], [1, 2, None])]
)
def test_null_aware_anti_join_matches_sql_not_in_semantics(spark, target, kept):
    source_df, target = (
        make_df(spark, "k long", list(zip(keys))) for keys in ([1, 2, None], target)
    )
    assert bag(joins.anti_join_null_aware(source_df, target, "k")) == bag(
        list(zip(kept))
    )


def test_foreign_key_filter_requires_all_keys_to_match(spark):
    child_df = make_df(spark, "a long, b long", [(1, 1), (1, 2), (2, 1)])
    parent_df = make_df(spark, "id long", [(1,), (1,)])
    assert bag(
        joins.filter_by_foreign_keys(
            child_df, [(parent_df, {"a": "id"}), (parent_df, {"b": "id"})]
        )
    ) == bag([(1, 1)])


@pytest.mark.usefixtures("tiny_partitions")
@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(2, True), (1, False)])
def test_fact_table_is_never_shuffled_by_dimension_id_block(
    spark, max_rows, is_broadcast
):
    facts_df = make_df(spark, "id long", [(1,), (1,), (99,), (100,), (None,)])
    flagged_df = joins.flag_dimension_matches(
        facts_df, spark.range(100), "id", "known", max_rows
    )
    assert bag(flagged_df) == bag(
        [(1, True), (1, True), (99, True), (100, False), (None, False)]
    )
    assert (
        ("BroadcastHashJoin" in get_physical_plan(flagged_df))
        == is_broadcast
        == ("_id_block" in get_physical_plan(flagged_df))
    )


@pytest.mark.usefixtures("tiny_partitions")
@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_when_row_count_is_within_threshold(
    spark, max_rows, is_broadcast
):
    joined_df = joins.lookup(
        spark.range(100), joins.broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.usefixtures("tiny_partitions")
@pytest.mark.parametrize(
    "join",
    [
        pytest.param(
            lambda skewed_df, uniform_df: joins.anti_join(skewed_df, uniform_df, "k"),
            id="anti",
        ),
        pytest.param(
            lambda skewed_df, uniform_df: joins.semi_join(skewed_df, uniform_df, "k"),
            id="semi",
        ),
        pytest.param(
            lambda skewed_df, uniform_df: joins.lookup_or_default(
                skewed_df, uniform_df, "k", "v"
            ),
            id="lookup",
        ),
        pytest.param(
            lambda skewed_df, uniform_df: joins.left_join(skewed_df, uniform_df, "k"),
            id="left, hot on the left",
        ),
        pytest.param(
            lambda skewed_df, uniform_df: joins.left_join(uniform_df, skewed_df, "k"),
            id="left, hot on the right",
        ),
    ],
)
@pytest.mark.parametrize(
    "even_key",
    ["id", "id + 1", "nullif(id, 0)"],
    ids=["ranged", "never null", "nullable"],
)
def test_hot_key_triggers_skew_join_optimisation(spark, join, even_key):
    skewed_key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    skewed_df = spark.range(0, 30_000, numPartitions=8).select(
        skewed_key.alias("k"), F.xxhash64("id").alias("payload")
    )
    uniform_df = spark.range(0, 3_000).select(
        F.expr(even_key).alias("k"), F.col("id").alias("v")
    )
    joined_df = join(skewed_df, uniform_df)
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.usefixtures("tiny_partitions")
def test_left_join_branches_reuse_shuffle_exchange(sides):
    joined_df = joins.left_join(*sides, "k")
    joined_df.collect()
    assert "ReusedExchange" in get_physical_plan(joined_df)
