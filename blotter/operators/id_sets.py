"""Exact sets of integer ids, stored as bitmaps with one 64-bit word per block of 64 consecutive ids.

Sequence-generated ids are dense, so their bitmap shuffles about 1/64 of the rows that ``distinct`` would.
Sparse ids need one row each, which is no worse than ``distinct``. Spark's built-in ``bitmap_construct_agg``
would use four kilobytes per sparse id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null

BLOCK, WORD = "_id_block", "_id_word"
_BLOCK_BITS = 6


def is_bigint_key(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether the key is a single ``bigint`` column, as id sets require."""
    dtypes = dict(df.dtypes)
    return [dtypes[name] for name in key] == ["bigint"]


def block_index(column: str) -> Column:
    """Return the index of the bitmap block that contains the id."""
    return F.shiftright(column, _BLOCK_BITS).alias(BLOCK)


def is_in_bitmap(column: str) -> Column:
    """Test whether the id is in the set, for a row already joined to its block's ``WORD``. Never returns null."""
    return F.coalesce(F.col(WORD).bitwiseAND(_bit_mask(column)) != 0, F.lit(False))


def count_ids_in_block(column: str) -> Column:
    """Build an aggregate that counts the distinct non-null ids in rows grouped by block."""
    return F.coalesce(F.bit_count(F.bit_or(_bit_mask(column))), F.lit(0))


def build_id_set(df: DataFrame, column: str) -> DataFrame:
    """Build a bitmap of the column's non-null ids, with one ``(BLOCK, WORD)`` row per non-empty block."""
    return (
        df.filter(all_not_null(column))
        .groupBy(block_index(column))
        .agg(F.bit_or(_bit_mask(column)).alias(WORD))
    )


def is_id_set(df: DataFrame) -> bool:
    """Return whether ``df`` has exactly the columns produced by ``build_id_set``."""
    return df.columns == [BLOCK, WORD]


def count_ids(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the number of ``rows`` and the exact number of distinct non-null ``ids``."""
    blocks = df.groupBy(block_index(column)).agg(
        F.count("*").alias("rows"), count_ids_in_block(column).alias("ids")
    )
    return blocks.agg(F.sum("rows").alias("rows"), F.sum("ids").alias("ids")).fillna(0)


def difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the set difference of two id sets, ``left`` minus ``right``."""
    joined = left.join(right.withColumnRenamed(WORD, "_other_word"), BLOCK, "left")
    remaining_bits = F.col(WORD).bitwiseAND(
        F.bitwise_not(F.coalesce("_other_word", F.lit(0)))
    )
    return joined.select(BLOCK, remaining_bits.alias(WORD)).filter(F.col(WORD) != 0)


def subtract_ids(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Return distinct ids in ``left`` but not ``right``, plus null if ``left`` has one. Only bitmaps are shuffled."""
    tagged = left.select(column, F.lit(True).alias("_ours")).union(
        right.select(column, F.lit(False))
    )
    left_word, right_word = (
        F.bit_or(F.when(side, _bit_mask(column)).otherwise(0))
        for side in (F.col("_ours"), ~F.col("_ours"))
    )
    words = tagged.groupBy(block_index(column)).agg(
        left_word.bitwiseAND(F.bitwise_not(right_word)), F.bool_or("_ours")
    )
    block, word, in_left = (words[index] for index in range(3))
    words = words.select(
        block, F.when(block.isNull(), in_left.cast("long")).otherwise(word).alias(WORD)
    )
    bits = words.filter(F.col(WORD) != 0).withColumn(
        "_place", F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    bits = bits.filter(F.getbit(WORD, "_place") == 1)
    return bits.select(
        (F.shiftleft(BLOCK, _BLOCK_BITS) + F.col("_place")).alias(column)
    )


def _bit_mask(column: str) -> Column:
    bit_offset = F.col(column).bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
