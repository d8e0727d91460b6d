"""Tests for matching and clustering, using synthetic people and offences with hand-computed results."""

import pytest

from blotter.matching import groups, jobs
from blotter.matching.witnesses import find_nearest_witnesses
from blotter.sources.police import OFFENCE, REPORTER, STATEMENT, WITNESS
from tests.records import write_extracts
from tests.support import SimulatedJobFailure, bag, make_df, stopping_at


def test_witness_deduplication_never_orphans_statements(spark, tmp_path, warehouse):
    retained_witnesses = [
        (1, "Ann", "x", 800),
        (3, "Ann", None, 800),
        (4, "Ann", None, 800),
        (None, "Ann", "x", 800),
    ]
    master_tables = {
        WITNESS: [*retained_witnesses, (2, " ANN", "X", 801)],
        STATEMENT: [(7, 2), (7, 1), (8, 3), (9, None)],
    }
    data_dir = write_extracts(tmp_path / "in", master_tables)
    with stopping_at(WITNESS.name), pytest.raises(SimulatedJobFailure):
        jobs.merge_duplicate_witnesses(spark, data_dir, warehouse.location)
    remapped_keys = bag([(7, 1), (7, 1), (8, 3), (9, None)])
    assert (
        bag(warehouse.read(STATEMENT).select(*STATEMENT.primary_key)) == remapped_keys
    )

    jobs.merge_duplicate_witnesses(spark, data_dir, warehouse.location)
    assert (
        bag(warehouse.read(STATEMENT).select(*STATEMENT.primary_key)) == remapped_keys
    )
    assert bag(warehouse.read(WITNESS)) == bag(retained_witnesses)


def test_exact_match_in_any_row_excludes_fuzzy_matches(spark):
    witnesses = [
        (9, "Ann Lee", "x"),
        (8, "Anne Lea", "x"),
        (7, "Anne Lea", "x"),
        (6, "Bo", "y"),
    ]
    reporters = [
        (1, "anne lee", "X "),
        (2, "Ánn Lée", "x"),
        (3, "An Lee", "x"),
        (3, "bo", "y"),
        (4, "Ann Le", "y"),
    ]
    matches_df = find_nearest_witnesses(
        make_df(spark, REPORTER, reporters), make_df(spark, WITNESS, witnesses)
    )
    assert bag(matches_df) == bag([(1, 7, 1), (2, 9, 2)])


def test_address_change_links_reporter_ids_at_both_addresses(spark):
    reporters = [
        (3, "Ann", "old"),
        (2, "ann", "OLD"),
        (2, "Ann", "new"),
        (1, "Ann", "new"),
        (4, "Ann"),
        (5, "Ann"),
    ]
    clusters_df = groups.cluster_reporters(make_df(spark, REPORTER, reporters))
    assert bag(clusters_df) == bag(
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    )


def test_typos_cluster_transitively_under_most_frequent_spelling(spark):
    offences = [(1, text) for text in ["theft", "THEFT ", "thef", "tef", "thetf!", " "]]
    assert bag(groups.cluster_spellings(make_df(spark, OFFENCE, offences))) == bag(
        [
            ("THEFT", 2, "THEFT", 3),
            ("THEF", 1, "THEFT", 3),
            ("TEF", 1, "THEFT", 3),
            ("THETF!", 1, "THETF!", 1),
        ]
    )


def test_crime_and_witness_with_same_id_are_not_linked(spark):
    statements_df = make_df(
        spark, STATEMENT, [(1, 3), (2, 3), (2, 4), (2, 4), (3, 1), (4, None)]
    )
    assert bag(groups.cluster_cases(statements_df)) == bag(
        [(1, 1, 2, 2), (2, 1, 2, 2), (3, 3, 1, 1)]
    )
