"""Tests for row numbers, running totals, ranks and quantiles against plain Python, with a hot key spanning partitions."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import ordering
from blotter.operators.aggregates import first_per_key
from blotter.operators.quantiles import exact_quantiles
from tests.support import bag, make_df

pytestmark = pytest.mark.usefixtures("tiny_partitions")


def generate_skewed_rows(num_rows=600):
    """Generate (key, value) rows where about half have key 0 and about a third have value 7."""
    rng = random.Random(1)
    return [
        (
            rng.choice([0, 0, 0, 1, 2, None]),
            rng.choice([7, *rng.sample(range(-90, 900), 2)]),
        )
        for _ in range(num_rows)
    ]


@pytest.fixture
def skewed(spark):
    return make_df(spark, "k long, v long", generate_skewed_rows())


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(skewed, partitions):
    numbered_df = ordering.add_row_numbers(
        skewed.select("v").repartition(partitions), "n", [F.desc("v")], base=2**40
    )
    values = sorted((value for _, value in generate_skewed_rows()), reverse=True)
    assert bag(numbered_df) == bag(list(enumerate(values, start=2**40 + 1)))


def test_unordered_row_numbers_are_consecutive_and_stable(spark):
    sparse_df = (
        spark.range(0, 100, numPartitions=10)
        .filter("id < 15 OR id > 70")
        .filter("id > 11")
    )
    numbered_df = ordering.add_row_numbers(sparse_df, "n")
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 33))
    assert bag(numbered_df.filter("id > 80")) == bag(
        [row for row in numbered_df.collect() if row.id > 80]
    )


def test_row_numbering_spreads_identical_rows_across_partitions(spark):
    identical_df = spark.range(0, 8_000, numPartitions=8).select(
        (F.col("id") * 0).alias("v")
    )
    partition_sizes_df = (
        ordering.add_row_numbers(identical_df, "n", ["v"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) <= 2_000


def test_sequence_keys_use_start_and_step(spark):
    keyed_df = ordering.add_sequence_keys(
        spark.range(3), "key", ["id"], start=100, step=-10
    )
    assert bag(keyed_df) == bag([(100, 0), (90, 1), (80, 2)])


def test_row_numbering_handles_empty_input(spark):
    assert ordering.add_row_numbers(spark.range(0), "n", ["id"]).collect() == []


def test_running_totals_carry_across_partitions(skewed):
    expected = []
    for key in {key for key, _ in generate_skewed_rows()}:
        values = sorted(
            {value for row_key, value in generate_skewed_rows() if row_key == key}
        )
        expected += zip(itertools.repeat(key), values, itertools.accumulate(values))
    assert bag(
        ordering.add_running_total(skewed.distinct(), ["k"], "v", "v", "total")
    ) == bag(expected)


def test_ties_share_a_rank(skewed):
    rows = generate_skewed_rows()
    expected = [
        (key, value, 1 + sum(k == key and v > value for k, v in rows))
        for key, value in rows
    ]
    assert bag(ordering.rank_by_count(skewed, ["k"], "v", "rank")) == bag(expected)


def test_input_splits_into_first_row_per_key_and_duplicates(spark):
    rows = [*generate_skewed_rows(), *[(0, -100)] * 50, (9, 1)]
    df = make_df(spark, "k long, v long", rows).repartition(5)
    first_rows = bag(
        [(key, min(v for k, v in rows if k == key)) for key in {key for key, _ in rows}]
    )
    assert bag(first_per_key(df, ["k"], ["v"])) == first_rows
    assert (
        bag(ordering.get_duplicate_rows(df, ["k"], ["v"])) == Counter(rows) - first_rows
    )


def test_quantiles_match_numpy(spark):
    rows = [*generate_skewed_rows(), (5, 3), (6, 0), (6, 10**15), (6, None), (8, None)]
    probabilities = {"lowest": 0.0, "median": 0.5, "p90": 0.9, "highest": 1.0}
    actual = exact_quantiles(
        make_df(spark, "k long, v long", rows), ["k"], "v", probabilities
    ).collect()
    assert Counter(row.k for row in actual) == Counter([0, 1, 2, None, 5, 6])
    for key, *quantiles in actual:
        values = [
            value for row_key, value in rows if row_key == key and value is not None
        ]
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )
