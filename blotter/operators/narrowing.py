"""Prune the scan of a large table to the rows that could match a batch.

The batch's join keys are summarised as a few range predicates, which are pushed down to the Parquet scan. If the
table is appended in key order, or its files are sorted by key, only row groups and pages in those ranges are read.
"""

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import any_of
from blotter.operators.joins import MAX_BROADCAST_ROWS, JoinKeys, normalize_join_keys

MAX_RANGES = 32

# Spark pushes predicates on these types down to Parquet, but not those on timestamps without a time zone.
_RANGE_TYPES = ("bigint", "date")
# Keys are first bucketed on a log scale, which gives at most 130,000 buckets regardless of cardinality.
_GROUPS_PER_DOUBLING = 1024
_EPOCH = datetime.date(1970, 1, 1)


def narrow_to(
    table: DataFrame, probe: DataFrame, on: JoinKeys, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Prefilter ``table`` to a superset of the rows that match ``probe`` under null-safe equality.

    Each integer or date key is filtered to the probe's ranges, regardless of probe size. If the probe has at most
    ``max_rows`` rows, an eight-byte key hash per row is also broadcast, so few unmatched rows are shuffled.
    """
    join_keys = normalize_join_keys(on)
    dtypes = dict(table.dtypes)
    keys = probe.select(
        *(
            F.col(probe_key).try_cast(dtypes[table_key]).alias(table_key)
            for probe_key, table_key in join_keys.items()
        )
    )
    row_count = None
    for key in keys.columns:
        if dtypes[key] in _RANGE_TYPES:
            range_filter, row_count = _build_range_filter(
                keys, key, is_date=dtypes[key] == "date"
            )
            table = table.filter(range_filter)
    if (keys.count() if row_count is None else row_count) > max_rows:
        return table
    hashes = keys.select(F.xxhash64(*keys.columns).alias("_probe_hash"))
    return table.join(
        F.broadcast(hashes),
        F.xxhash64(*keys.columns) == F.col("_probe_hash"),
        "left_semi",
    )


def _build_range_filter(df: DataFrame, key: str, is_date: bool) -> tuple[Column, int]:
    """Return a range filter that covers every key value but skips the widest gaps, and the row count of ``df``."""
    numeric_key = F.unix_date(key) if is_date else F.col(key)
    bucket = F.signum(numeric_key) * F.floor(
        F.log2(F.abs(numeric_key.cast("double")) + 1) * _GROUPS_PER_DOUBLING
    )
    bucket_stats = (
        df.groupBy(bucket)
        .agg(F.min(numeric_key), F.max(numeric_key), F.count("*"))
        .collect()
    )
    ranges = sorted((low, high) for _, low, high, _ in bucket_stats if low is not None)

    gaps = np.array(
        [
            float(low - high)
            for (_, high), (low, _) in zip(ranges, ranges[1:], strict=False)
        ]
    )
    splits = sorted(
        int(index) + 1
        for index in np.argsort(-gaps, kind="stable")[: MAX_RANGES - 1]
        if gaps[index] > 1
    )

    def to_sql_literal(value: int) -> str:
        return (
            f"DATE '{_EPOCH + datetime.timedelta(days=value)}'"
            if is_date
            else f"{value}L"
        )

    conditions = [
        F.expr(
            f"`{key}` >= {to_sql_literal(ranges[start][0])} AND `{key}` <= {to_sql_literal(ranges[stop - 1][1])}"
        )
        for start, stop in zip([0, *splits], [*splits, len(ranges)], strict=True)
        if ranges
    ]
    has_null = len(ranges) < len(bucket_stats)
    return any_of(conditions + [F.col(key).isNull()] * has_null), sum(
        row_count for *_, row_count in bucket_stats
    )
