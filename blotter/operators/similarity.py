"""Edit-distance similarity joins that use blocking to avoid a cross join.

An edit inserts, deletes or substitutes one character. All searches are exact for strings of any length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null
from blotter.operators.aggregates import union_by_name, count_by, distinct_values
from blotter.operators.joins import broadcast_if_small, inner_join, lookup
from blotter.runtime import checkpoint_dataframe

# Up to this block size, pairwise comparison is cheaper than generating signatures.
DIRECT_COMPARISON_LIMIT = 64
# Deletion variants grow quadratically with length, so longer strings are indexed by segment instead.
VARIANT_LENGTH_LIMIT = 48
# Number of zones per split, and maximum split depth, for the single-edit search.
_ZONES, _ZONE_LEVELS = 3, 2


def explode_one_edit_patterns(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each row into its ``(gap, rest)`` patterns. Two strings share one iff they are within one edit.

    A pattern is the string with a wildcard at position ``gap``, either replacing a character or inserted.
    """
    length = F.length(text_col)
    slots = df.withColumn("_slot", F.explode(F.sequence(F.lit(1), 2 * length + 1)))
    is_substitution = F.col("_slot") <= length
    rest = F.when(
        is_substitution, _delete_char(F.col(text_col), F.col("_slot"))
    ).otherwise(F.col(text_col))
    # Replace long values with their 64-character digest, so shuffle size is linear in length, not quadratic.
    rest_key = F.when(F.length(rest) < 64, rest).otherwise(F.sha2(rest, 256))
    gap = F.when(is_substitution, F.col("_slot")).otherwise(F.col("_slot") - length)
    return slots.select(*df.columns, gap.alias("gap"), rest_key.alias("rest"))


def find_one_edit_pairs(
    probes: DataFrame,
    reference: DataFrame,
    text_col: str,
    direct_limit: int = DIRECT_COMPARISON_LIMIT,
) -> DataFrame:
    """Pair each distinct probe string with every reference string within one edit, returned as ``match``.

    Strings that are identical outside one zone form a block and are compared directly, so each is shuffled a few
    times rather than twice per character. In blocks with more than ``direct_limit`` reference strings, such as the
    addresses of one town, the zone is split again. Blocks still oversized fall back to ``explode_one_edit_patterns``.
    """

    def init_blocks(df: DataFrame) -> DataFrame:
        return (
            checkpoint_dataframe(distinct_values(df, text_col))
            .select(text_col, F.lit(0), text_col)
            .toDF("_text", "_block", "_zone")
        )

    probes, reference, probe_parts, reference_parts = (
        init_blocks(probes),
        init_blocks(reference),
        [],
        [],
    )
    for _ in range(_ZONE_LEVELS):
        probes, reference = _explode_zones(probes, slack=1), _explode_zones(
            reference, slack=0
        )
        oversized_blocks = _find_oversized_blocks(reference, direct_limit)
        probe_parts.append(
            _filter_by_block_size(probes, oversized_blocks, False).drop("_zone")
        )
        reference_parts.append(
            _filter_by_block_size(reference, oversized_blocks, False).drop("_zone")
        )
        probes, reference = (
            checkpoint_dataframe(_filter_by_block_size(df, oversized_blocks, True))
            for df in (probes, reference)
        )

    def build_block_index(
        parts: list[DataFrame], oversized_df: DataFrame, output_col: str
    ) -> DataFrame:
        block_key = F.xxhash64("_block", "gap", "rest").alias("_block")
        return union_by_name(
            [
                *parts,
                explode_one_edit_patterns(oversized_df, "_zone").select(
                    "_text", block_key
                ),
            ]
        ).toDF(output_col, "_block")

    # Force a sort-merge join: Spark estimates exploded rows from their input size and might broadcast them.
    pairs = build_block_index(probe_parts, probes, text_col).join(
        build_block_index(reference_parts, reference, "match").hint("merge"), "_block"
    )
    return (
        pairs.filter(F.levenshtein(text_col, "match", 1) >= 0)
        .select(text_col, "match")
        .distinct()
    )


def find_similar_pairs(
    probes: DataFrame,
    reference: DataFrame,
    block_col: str,
    text_col: str,
    max_edits: int,
    direct_limit: int = DIRECT_COMPARISON_LIMIT,
) -> DataFrame:
    """Return the pairs from ``generate_candidate_pairs`` within ``max_edits``, with the distance as ``edits``."""
    pairs = generate_candidate_pairs(
        probes, reference, block_col, text_col, max_edits, direct_limit
    )
    return pairs.withColumn(
        "edits", F.levenshtein(text_col, "match", max_edits)
    ).filter(F.col("edits") >= 0)


def generate_candidate_pairs(
    probes: DataFrame,
    reference: DataFrame,
    block_col: str,
    text_col: str,
    max_edits: int,
    direct_limit: int = DIRECT_COMPARISON_LIMIT,
) -> DataFrame:
    """Pair each distinct probe (block, text) with candidate reference rows in its block, including all true matches.

    ``reference`` must have one row per block and text; its text is returned as ``match`` with its other columns.
    In a normal block, a probe is paired with every reference row. In a block with more than ``direct_limit`` of
    them, it is paired only with those sharing a signature, which every string within ``max_edits`` does.
    """
    probes = probes.select(block_col, text_col, F.xxhash64(block_col).alias("_block"))
    reference = reference.withColumn("_block", F.xxhash64(block_col))
    oversized_blocks = _find_oversized_blocks(reference, direct_limit)

    def filter_blocks(df: DataFrame, is_oversized: bool) -> DataFrame:
        return _filter_by_block_size(df, oversized_blocks, is_oversized).drop("_block")

    direct_pairs = inner_join(
        filter_blocks(probes, False).distinct(),
        filter_blocks(reference, False).withColumnRenamed(text_col, "match"),
        block_col,
    )
    if oversized_blocks.isEmpty():
        return direct_pairs
    signature_pairs = _join_on_signatures(
        filter_blocks(probes, True).distinct(),
        filter_blocks(reference, True),
        block_col,
        text_col,
        max_edits,
        direct_limit,
    )
    return direct_pairs.unionByName(signature_pairs)


def _find_oversized_blocks(reference: DataFrame, direct_limit: int) -> DataFrame:
    return broadcast_if_small(
        count_by(reference, ["_block"], "_crowd").filter(F.col("_crowd") > direct_limit)
    )


def _filter_by_block_size(
    df: DataFrame, oversized_blocks: DataFrame, is_oversized: bool
) -> DataFrame:
    """Return the rows whose ``_block`` is in ``oversized_blocks`` if ``is_oversized``, otherwise the other rows."""
    return (
        lookup(df, oversized_blocks, "_block")
        .filter(all_not_null("_crowd") == is_oversized)
        .drop("_crowd")
    )


def _join_on_signatures(
    probes: DataFrame,
    reference: DataFrame,
    block_col: str,
    text_col: str,
    max_edits: int,
    direct_limit: int,
) -> DataFrame:
    """Join probe and reference rows that are in the same block and share a signature."""
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def repartition_by_row_id(df: DataFrame, id_col: str) -> DataFrame:
        """Add a hash ID that represents each row in the large join, and repartition evenly by it."""
        return checkpoint_dataframe(
            df.withColumn(id_col, F.xxhash64(block_col, text_col)).repartition(
                num_partitions, id_col
            )
        )

    def select_signature_input(df: DataFrame, id_col: str) -> DataFrame:
        return df.select(id_col, F.xxhash64(block_col), text_col).toDF(
            "_row", "_block", "_text"
        )

    probes = repartition_by_row_id(probes, "_probe")
    reference = repartition_by_row_id(reference, "_known")
    probe_signatures, reference_signatures = _build_signatures(
        select_signature_input(probes, "_probe"),
        select_signature_input(reference, "_known"),
        max_edits,
        direct_limit,
    )
    # Force a sort-merge join: Spark estimates exploded rows from their input size and might broadcast them.
    id_pairs = probe_signatures.toDF("_probe", "_signature").join(
        reference_signatures.toDF("_known", "_signature").hint("merge"), "_signature"
    )
    id_pairs = id_pairs.select("_probe", "_known").distinct()
    pairs = inner_join(
        inner_join(id_pairs, probes, "_probe"),
        reference.withColumnRenamed(text_col, "match"),
        ["_known", block_col],
    )
    return pairs.drop("_probe", "_known")


def _build_signatures(
    probes: DataFrame, reference: DataFrame, max_edits: int, direct_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Build (row, signature) pairs for both sides: deletion variants for short strings, segments for long ones.

    A segment shared by too many reference strings is not selective. It becomes its own block, and the search
    repeats on the remainder of each string until the segments are selective or the remainders are short.
    """
    probe_parts = []
    reference_parts = []
    length = F.length("_text")
    while True:
        probe_parts.append(
            _generate_deletion_variants(
                probes.filter(length - max_edits <= VARIANT_LENGTH_LIMIT), max_edits
            )
        )
        reference_parts.append(
            _generate_deletion_variants(
                reference.filter(length <= VARIANT_LENGTH_LIMIT), max_edits
            )
        )
        probes = _explode_segments(
            probes.filter(length + max_edits > VARIANT_LENGTH_LIMIT),
            max_edits,
            slack=max_edits,
        )
        reference = _explode_segments(
            reference.filter(length > VARIANT_LENGTH_LIMIT), max_edits, slack=0
        )

        oversized_blocks = _find_oversized_blocks(reference, direct_limit)
        probe_parts.append(
            _filter_by_block_size(probes, oversized_blocks, False).drop("_text")
        )
        reference_parts.append(
            _filter_by_block_size(reference, oversized_blocks, False).drop("_text")
        )
        if oversized_blocks.isEmpty():
            return union_by_name(probe_parts), union_by_name(reference_parts)
        probes, reference = (
            checkpoint_dataframe(
                _filter_by_block_size(df, oversized_blocks, True).distinct()
            )
            for df in (probes, reference)
        )


def _generate_deletion_variants(df: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant with up to ``max_edits`` characters deleted. Strings within that distance share a variant."""
    variants = df.withColumn("_cut", F.lit(1))
    for _ in range(max_edits):
        # Deletions are applied left to right; a position past the end is a no-op.
        variants = variants.withColumn(
            "_cut", F.explode(F.sequence("_cut", F.length("_text") + 1))
        )
        variants = variants.withColumn(
            "_text", _delete_char(F.col("_text"), F.col("_cut"))
        )
    return variants.select("_row", F.xxhash64("_block", "_text").alias("_block"))


def _explode_segments(df: DataFrame, max_edits: int, slack: int) -> DataFrame:
    """Explode to one row per segment, removing the segment from ``_text`` and hashing it into ``_block``.

    At least one of a reference string's ``max_edits + 1`` segments is unchanged in a matching probe, whose length
    and segment offset differ by at most ``slack``. With that segment removed, the two are still within ``max_edits``.
    """
    num_segments = max_edits + 1
    length = F.length("_text")
    segments = (
        df.withColumn("_length", F.explode(F.sequence(length - slack, length + slack)))
        .withColumn("_shift", F.explode(F.sequence(F.lit(-slack), F.lit(slack))))
        .withColumn("_piece", F.explode(F.sequence(F.lit(0), F.lit(num_segments - 1))))
    )
    width = F.floor(F.col("_length") / num_segments)
    start = F.greatest(F.col("_piece") * width + F.col("_shift"), F.lit(0)) + 1
    block_key = F.xxhash64(
        "_block", "_length", "_piece", F.substr(F.col("_text"), start, width)
    )
    return segments.select(
        "_row",
        block_key.alias("_block"),
        F.overlay("_text", F.lit(""), start, width).alias("_text"),
    )


def _explode_zones(df: DataFrame, slack: int) -> DataFrame:
    """Explode to one row per subzone of ``_zone``, hashing the surrounding prefix and suffix into ``_block``.

    The prefix is anchored at the start and the suffix at the end, so an edit between them affects neither. Their
    lengths derive from the reference zone's length, which differs from a probe's by at most ``slack``.
    """
    zone = F.col("_zone")
    length = F.length("_zone")
    width = F.col("_width")
    zone_index = F.col("_place")
    widths = F.sequence(
        *(
            F.floor(F.greatest(length + delta, F.lit(0)) / _ZONES)
            for delta in (-slack, slack)
        )
    )
    subzones = df.withColumn("_width", F.explode(widths))
    subzones = subzones.withColumn(
        "_place", F.explode(F.sequence(F.lit(0), F.lit(_ZONES - 1)))
    )
    prefix_len = zone_index * width
    suffix_len = (_ZONES - 1 - zone_index) * width
    block_key = F.xxhash64(
        "_block", width, zone_index, F.left(zone, prefix_len), F.right(zone, suffix_len)
    )
    return subzones.select(
        "_text",
        block_key.alias("_block"),
        F.substr(zone, prefix_len + 1, length - prefix_len - suffix_len).alias("_zone"),
    )


def _delete_char(text: Column, position: Column) -> Column:
    return F.overlay(text, F.lit(""), position, 1)
