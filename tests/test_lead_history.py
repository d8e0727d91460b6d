"""Tests for lead officer history (SCD Type 2) with any number of allocations per crime. Allocations are synthetic."""

import datetime
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.integration.lead_history import (
    LEAD_STARTS,
    MAX_WINDOW_STARTS,
    apply_allocations,
    build_versions,
)
from blotter.sources import police
from tests.records import parse_timestamp
from tests.support import bag, make_df, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("tiny_partitions")

DAYS = [
    parse_timestamp("2024-01-01 09:00:00") + datetime.timedelta(days=days)
    for days in range(12)
]


def brute_force_lead_history(starts):
    history = []
    for crime, rows in itertools.groupby(
        sorted(row for row in starts if None not in row), lambda row: row[0]
    ):
        deduplicated = [
            next(tied_rows)
            for _, tied_rows in itertools.groupby(rows, lambda row: row[1])
        ]
        changes = [
            next(same_lead_rows)
            for _, same_lead_rows in itertools.groupby(deduplicated, lambda row: row[2])
        ]
        ends = [start for _, start, _ in changes[1:]] + [None]
        for version, ((_, start, lead), end) in enumerate(
            zip(changes, ends, strict=True), start=1
        ):
            history.append((crime, version, lead, start, end, end is None))
    return bag(history)


def generate_lead_changes(spark, row_count, crime_id_expr):
    start_expr = "timestampadd(second, id, timestamp_ntz '2020-01-01')"
    return (
        spark.range(row_count)
        .selectExpr(crime_id_expr, start_expr, "id % 7")
        .toDF(*LEAD_STARTS.columns)
    )


def test_non_skewed_lead_starts_are_shuffled_once(spark):
    starts_df = generate_lead_changes(spark, 2_000, "id div 4")
    assert (
        count_shuffled_rows(spark, lambda: build_versions(starts_df).collect())
        < 1.5 * 2_000
    )


def test_skewed_crime_is_split_across_partitions(spark):
    row_count = 2 * MAX_WINDOW_STARTS
    history_df = build_versions(
        generate_lead_changes(spark, row_count, f"id div {row_count}")
    )
    rows_per_partition = Counter(
        row.task
        for row in history_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert rows_per_partition.total() == row_count
    assert max(rows_per_partition.values()) <= row_count / 2


def test_skewed_and_non_skewed_crimes_match_brute_force(spark):
    rng = random.Random(1)
    starts = [
        (32 * crime, rng.choice(DAYS), rng.randrange(3))
        for crime in range(40)
        for _ in range(crime)
    ]
    assert bag(
        build_versions(make_df(spark, LEAD_STARTS, starts), max_starts=20)
    ) == brute_force_lead_history(starts)


def test_incremental_load_matches_full_rebuild_with_nulls_duplicates_and_empty_batches(
    spark, warehouse
):
    rng, applied_rows = random.Random(2), []
    column_values = (
        [None, -(2**63), 2**63 - 1, *range(10)],
        [None, *DAYS],
        [None, 7, 8, 9],
    )
    for size in (0, 80, 15):
        batch = [tuple(map(rng.choice, column_values)) for _ in range(size)] * 2
        applied_rows += batch
        batch_df = make_df(
            spark,
            police.ALLOCATION,
            [(crime, None, None, lead, start) for crime, start, lead in batch],
        )
        assert bag(apply_allocations(warehouse, batch_df)) == brute_force_lead_history(
            applied_rows
        )
