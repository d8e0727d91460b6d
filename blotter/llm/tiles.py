"""Tiled pairwise comparison of probe rows against all rows in their group, with each tile sized to fit a task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import inner_join

TILE_KEYS = ("tile_row", "tile_column")


def replicate_to_tiles(
    df: DataFrame, group_col: str, is_probe: Column, weight: Column, max_weight: int
) -> DataFrame:
    """Replicate rows across tiles so that each probe is paired with each row in its group exactly once.

    ``df`` must have a ``node`` id. Each replica gets ``TILE_KEYS`` and an ``as_probe`` flag. Each side of a tile
    has a total weight of about ``max_weight``. Groups without probes are dropped.
    """

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, weight)) / max_weight), F.count_if(condition)
        )

    def hash_to_block(num_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(num_blocks_col))

    def assign_tile(row: Column, column: Column, as_probe: bool) -> Column:
        return F.struct(
            row.alias(TILE_KEYS[0]),
            column.alias(TILE_KEYS[1]),
            F.lit(as_probe).alias("as_probe"),
        )

    grid_sizes_df = df.groupBy(group_col).agg(
        count_blocks(is_probe).alias("_rows"),
        count_blocks(F.lit(True)).alias("_columns"),
    )
    member_tiles = F.transform(
        F.sequence(F.lit(0), F.col("_rows") - 1),
        lambda row: assign_tile(row, hash_to_block("_columns"), False),
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), F.col("_columns") - 1),
        lambda column: assign_tile(hash_to_block("_rows"), column, True),
    )
    assignments = F.inline(
        F.when(is_probe, F.concat(member_tiles, probe_tiles)).otherwise(member_tiles)
    )
    return inner_join(df, grid_sizes_df.filter(F.col("_rows") > 0), group_col).select(
        *df.columns, assignments
    )
