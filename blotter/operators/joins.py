"""Equi-joins that tolerate key skew on either side.

Adaptive query execution (AQE) splits a skewed partition across tasks, but only if *both* join inputs come
directly from a shuffle. A side that was aggregated to one row per key is already partitioned by that key, so Spark
would skip its shuffle and lose the skew optimisation. These joins therefore use a computed copy of the right
join key, which forces a new shuffle. If *both* sides have one row per key, there is no skew, and a plain
``DataFrame.join`` is better because it avoids that shuffle.

The joins add no broadcast hints, so Spark only broadcasts a side under the session's threshold. For cases where
Spark greatly overestimates the size, ``broadcast_if_small`` and ``flag_dimension_matches`` count the rows before
adding a hint. A side used only for existence checks is reduced to an id set (a bitmap), which is usually much
smaller than its distinct ids.

``on`` is a column name, a list of names that both sides share, or a mapping from left to right names. The
right join keys are dropped from the result. Null keys never match unless ``null_safe`` is set.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null
from blotter.operators import id_sets
from blotter.runtime import checkpoint_dataframe, estimate_size_in_bytes

JoinKeys = str | Sequence[str] | Mapping[str, str]

# Tens of megabytes for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def inner_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, null_safe: bool = False
) -> DataFrame:
    """Return one row per matching pair of rows."""
    return _join(left, right, on, "inner", null_safe)


def left_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return one row per matching pair, plus the unmatched left rows.

    Spark cannot split skewed partitions on the right of a left outer join, so this unions an inner join and an
    anti join that share one shuffle of ``left``. Prefer ``lookup`` when ``right`` has at most one row per key.
    """
    # Null-safe comparison stops Spark from adding a null filter on ``left`` to only one of the branches.
    right = right.filter(all_not_null(*normalize_join_keys(on).values()))
    matched_df, unmatched_df = (
        join(left, right, on, null_safe=True) for join in (inner_join, anti_join)
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, null_safe: bool = False
) -> DataFrame:
    """Left join ``lookup_df``, which must have at most one row per key. Unmatched rows get nulls."""
    return _join(df, lookup_df, on, "left", null_safe)


def lookup_or_default(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    value_col: str,
    default: Any = None,
) -> DataFrame:
    """Add the minimum matching ``value_col`` from ``lookup_df``, or else ``default``. Preserves the row count."""
    min_values = lookup_df.groupBy(*normalize_join_keys(on).values()).agg(
        F.min(value_col).alias(value_col)
    )
    return lookup(df, min_values, on).withColumn(
        value_col, F.coalesce(value_col, F.lit(default))
    )


def flag_matches(
    df: DataFrame,
    target: DataFrame,
    on: JoinKeys,
    flag_col: str,
    null_safe: bool = False,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the join key exists in ``target``."""
    if not null_safe and _has_bigint_join_key(df, target, on):
        ((left_key, right_key),) = normalize_join_keys(on).items()
        joined = lookup(
            df.select("*", id_sets.block_index(left_key)),
            id_sets.build_id_set(target, right_key),
            id_sets.BLOCK,
        )
        return joined.select(
            *df.columns, id_sets.is_in_bitmap(left_key).alias(flag_col)
        )
    keys = _distinct_keys(target, on).withColumn(flag_col, F.lit(True))
    return lookup(df, keys, on, null_safe).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def flag_dimension_matches(
    df: DataFrame,
    dimension: DataFrame,
    on: JoinKeys,
    flag_col: str,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Like ``flag_matches``, for a fact table whose rows mostly reference a narrow range of dimension ids.

    An id set of at most ``max_rows`` blocks is broadcast. A larger dimension is joined on the id itself, because
    joining on blocks would skew most fact rows onto one join key.
    """
    ((left_key, right_key),) = normalize_join_keys(on).items()
    dimension_ids = id_sets.build_id_set(dimension, right_key)
    if _is_under_broadcast_limit(dimension_ids) or dimension_ids.count() <= max_rows:
        joined = df.select("*", id_sets.block_index(left_key)).join(
            F.broadcast(dimension_ids), id_sets.BLOCK, "left"
        )
        return joined.select(
            *df.columns, id_sets.is_in_bitmap(left_key).alias(flag_col)
        )
    keys = _distinct_keys(dimension, on).withColumn(flag_col, F.lit(True))
    return lookup(df, keys, on).withColumn(flag_col, F.col(flag_col).isNotNull())


def semi_join(
    df: DataFrame, target: DataFrame, on: JoinKeys, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose join key exists in ``target``."""
    return _filter_by_match(df, target, on, null_safe, matched=True)


def filter_by_foreign_keys(
    df: DataFrame, parents: Sequence[tuple[DataFrame, JoinKeys]]
) -> DataFrame:
    """Return the rows that have a match in every ``(parent, on)``. Duplicate parent keys cause no fan-out.

    A parent shared by several child tables can be passed as the result of ``build_id_set``, so it is read only once.
    """
    for parent, on in parents:
        df = (
            _filter_by_id_set(df, parent, on)
            if id_sets.is_id_set(parent)
            else semi_join(df, parent, on)
        )
    return df


def anti_join(
    df: DataFrame, target: DataFrame, on: JoinKeys, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose join key does not exist in ``target``, like SQL's ``NOT EXISTS``."""
    return _filter_by_match(df, target, on, null_safe, matched=False)


def anti_join_null_aware(df: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``target``, with the null semantics of SQL's ``NOT IN``.

    Any null key in ``target`` makes the result empty, and a null key in ``df`` is kept only if ``target`` is empty.
    Spark's built-in ``NOT IN`` would broadcast ``target`` regardless of its size.
    """
    has_null_key = target.agg(F.bool_or(F.col(key).isNull())).scalar()
    is_comparable = has_null_key.isNull() | (~has_null_key & all_not_null(key))
    return anti_join(df.filter(is_comparable), target, key)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a DataFrame of fixed-width columns and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark estimates an aggregate's size from its input, and would shuffle the large side before learning the real size.
    """
    checkpointed = checkpoint_dataframe(df)
    return (
        F.broadcast(checkpointed) if checkpointed.count() <= max_rows else checkpointed
    )


def normalize_join_keys(on: JoinKeys) -> Mapping[str, str]:
    """Convert ``on`` to a mapping from left to right column names."""
    if isinstance(on, Mapping):
        return on
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def _is_under_broadcast_limit(df: DataFrame) -> bool:
    """Return whether the estimated size is within the auto-broadcast threshold, which makes a count unnecessary."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(df) <= threshold


def _has_bigint_join_key(df: DataFrame, target: DataFrame, on: JoinKeys) -> bool:
    join_keys = normalize_join_keys(on)
    return id_sets.is_bigint_key(df, list(join_keys)) and id_sets.is_bigint_key(
        target, list(join_keys.values())
    )


def _filter_by_id_set(df: DataFrame, id_set: DataFrame, on: JoinKeys) -> DataFrame:
    (key,) = normalize_join_keys(on)
    joined = lookup(df.select("*", id_sets.block_index(key)), id_set, id_sets.BLOCK)
    return joined.filter(id_sets.is_in_bitmap(key)).select(*df.columns)


def _distinct_keys(target: DataFrame, on: JoinKeys) -> DataFrame:
    return target.select(*normalize_join_keys(on).values()).distinct()


def _filter_by_match(
    df: DataFrame, target: DataFrame, on: JoinKeys, null_safe: bool, matched: bool
) -> DataFrame:
    dtypes = dict(df.dtypes)
    # String keys are cleaned upstream. Spark would push a semi or anti join below that projection and then
    # re-evaluate the cleaning for the shuffle, sort and comparison. It does not push down an outer join.
    has_string_key = any(dtypes[name] == "string" for name in normalize_join_keys(on))
    if has_string_key or (not null_safe and _has_bigint_join_key(df, target, on)):
        flagged = flag_matches(df, target, on, "_matched", null_safe)
        return flagged.filter(F.col("_matched") == matched).drop("_matched")
    return _join(
        df,
        _distinct_keys(target, on),
        on,
        "left_semi" if matched else "left_anti",
        null_safe,
    )


def _join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str, null_safe: bool
) -> DataFrame:
    join_keys = normalize_join_keys(on)
    if not null_safe:
        right = right.filter(all_not_null(*join_keys.values()))
    # Spark optimises away a cast, ``coalesce`` or null check on a non-nullable key, but keeps ``greatest``.
    key_copies = {
        f"_right_{name}": F.greatest(name, name) for name in join_keys.values()
    }
    key_pairs = zip(map(F.col, join_keys), map(F.col, key_copies), strict=True)
    condition = [
        left_key.eqNullSafe(right_key) if null_safe else left_key == right_key
        for left_key, right_key in key_pairs
    ]
    return left.join(
        right.withColumns(key_copies).drop(*join_keys.values()), condition, how
    ).drop(*key_copies)
