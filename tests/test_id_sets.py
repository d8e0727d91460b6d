"""Tests comparing bitmap ID sets with Python sets at block boundaries and 64-bit integer limits."""

import pytest

from blotter.operators import id_sets, joins
from tests.support import bag, make_df

LEFT_IDS = [
    -(2**63),
    -65,
    -64,
    -1,
    0,
    0,
    31,
    32,
    63,
    63,
    64,
    127,
    2**32,
    2**63 - 1,
    None,
]
RIGHT_IDS = [-(2**63) + 1, -64, -1, 1, 32, 63, 64, 64, 2**63 - 1, None]


@pytest.fixture
def sides(spark):
    return [make_df(spark, "id long", list(zip(ids))) for ids in (LEFT_IDS, RIGHT_IDS)]


def test_membership_is_exact(sides):
    expected = [
        (left_id, left_id is not None and left_id in RIGHT_IDS) for left_id in LEFT_IDS
    ]
    assert bag(joins.flag_matches(*sides, "id", "found")) == bag(expected)


def test_difference_is_exact(sides):
    bitmaps = id_sets.difference(
        *(id_sets.build_id_set(df, "id") for df in sides)
    ).collect()
    ids = {
        64 * block + bit
        for block, bitmap in bitmaps
        for bit in range(64)
        if bitmap >> bit & 1
    }
    assert ids == set(LEFT_IDS) - set(RIGHT_IDS)
    assert all(bitmap for _, bitmap in bitmaps)


def test_distinct_count_ignores_duplicates_and_nulls(sides):
    assert bag(id_sets.count_ids(sides[0], "id")) == bag([(15, 12)])
    assert bag(id_sets.count_ids(sides[0].limit(0), "id")) == bag([(0, 0)])


def test_consecutive_ids_are_packed_64_per_row(spark):
    assert id_sets.build_id_set(spark.range(6_400), "id").count() == 100


@pytest.mark.parametrize("with_null", [[], [None]])
def test_subtract_ids_returns_distinct_unmatched_ids(spark, with_null):
    left_df = make_df(
        spark,
        "id long",
        list(zip([-(2**63), -65, -1, 0, 63, 63, 64, 2**63 - 1, *with_null])),
    )
    right_df = make_df(spark, "id long", list(zip([-1, 0, 5, 64, None])))
    assert bag(id_sets.subtract_ids(left_df, right_df, "id")) == bag(
        list(zip([-(2**63), -65, 63, 2**63 - 1, *with_null]))
    )
