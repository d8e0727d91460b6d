"""Tests for how checkpointing affects a DataFrame's data and size estimate."""

from blotter.runtime import UNKNOWN_BYTES, checkpoint_dataframe, estimate_size_in_bytes
from tests.support import bag


def test_size_estimates_do_not_compound_across_iterative_joins(spark):
    # The synthetic text is an invalid UTF-8 byte, which checkpointing must preserve.
    df = spark.range(3).selectExpr("id", "cast(X'FF' as string) as text")
    for _ in range(6):
        df = checkpoint_dataframe(df.join(df.select("id"), "id"))
        assert estimate_size_in_bytes(df) <= UNKNOWN_BYTES
    assert bag(df.selectExpr("id", "hex(text)")) == bag(
        [(0, "FF"), (1, "FF"), (2, "FF")]
    )


def test_checkpoint_preserves_size_estimate_of_small_dataframe(spark):
    assert estimate_size_in_bytes(
        checkpoint_dataframe(spark.range(3))
    ) == estimate_size_in_bytes(spark.range(3))
