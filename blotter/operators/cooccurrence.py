"""Find pairs of items that co-occur in at least two baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.aggregates import count_by
from blotter.operators.joins import flag_matches, inner_join, lookup
from blotter.runtime import checkpoint_dataframe

TILE_SIZE = 256


def find_frequent_pairs(
    df: DataFrame, basket_col: str, item_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` that share at least two baskets, with the exact count in ``baskets``.

    ``df`` must have one row per basket and item, without nulls. A very large basket has too many pairs to
    enumerate, and nearly all of them occur only once. Each item is therefore excluded from its largest basket
    (the ``home`` column) before pairing, which removes the overall largest basket entirely. This undercounts a
    frequent pair by at most one basket, which is added back by looking up each item in the other's largest basket.
    """
    items = checkpoint_dataframe(
        _with_basket_size(
            df.select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
        )
    )
    largest_baskets = items.groupBy("item").agg(
        F.max_by("basket", F.struct("size", "basket")).alias("home")
    )
    pruned = (
        lookup(items, largest_baskets, "item")
        .filter(F.col("basket") != F.col("home"))
        .drop("size")
    )

    pair_counts = count_by(
        _generate_tiled_pairs(pruned, tile_size),
        ["item_a", "item_b", "home_a", "home_b"],
        "baskets",
    )
    pair_counts = flag_matches(
        pair_counts, items, {"home_a": "basket", "item_b": "item"}, "at_home_a"
    )
    pair_counts = flag_matches(
        pair_counts, items, {"home_b": "basket", "item_a": "item"}, "at_home_b"
    )
    # If each item is in the other's largest basket, it is the same basket, so count it once.
    total = F.col("baskets") + (F.col("at_home_a") | F.col("at_home_b")).cast("long")
    return pair_counts.select("item_a", "item_b", total.alias("baskets")).filter(
        F.col("baskets") >= 2
    )


def _with_basket_size(items: DataFrame) -> DataFrame:
    """Add the basket ``size`` and drop baskets with fewer than two items."""
    return inner_join(
        items, count_by(items, ["basket"], "size").filter(F.col("size") > 1), "basket"
    )


def _generate_tiled_pairs(items: DataFrame, tile_size: int) -> DataFrame:
    """Pair each basket's items with a tiled self-join, limiting each join key to about ``tile_size`` items."""
    num_tiles = F.ceil(F.col("size") / tile_size)
    tiled = checkpoint_dataframe(_with_basket_size(items)).select(
        "*",
        F.pmod(F.xxhash64("item"), num_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other_tile"),
    )

    def build_join_side(side: str, other: str) -> DataFrame:
        renames = {
            "item": f"item_{side}",
            "home": f"home_{side}",
            "tile": f"tile_{side}",
            "other_tile": f"tile_{other}",
        }
        return tiled.drop("size").withColumnsRenamed(renames)

    # Force a sort-merge join: Spark estimates size from the rows before the explode and might broadcast them.
    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), ["basket", "tile_a", "tile_b"]
    )
    return pairs.filter(F.col("item_a") < F.col("item_b"))
