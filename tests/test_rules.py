"""Tests for merge rules loaded from a file. The region and its records are synthetic."""

from dataclasses import replace

import pytest

from blotter import cli
from blotter.integration.jobs import integrate_witnesses
from blotter.integration.rules import DEFAULT_RULES, load_rules
from blotter.sources import police
from blotter.streaming.jobs import stream_integrate_witnesses
from tests.records import parse_timestamp, write_extracts
from tests.support import bag


@pytest.fixture
def rules_file(tmp_path):
    def write_rules(text):
        (tmp_path / "rules.toml").write_text(text)
        return str(tmp_path / "rules.toml")

    return write_rules


def test_rules_file_overrides_only_specified_rules(rules_file):
    rules = load_rules(
        rules_file("default_station = 7\ngrade_bands = [[3, 1], [5, 2]]")
    )
    assert rules == replace(
        DEFAULT_RULES, default_station=7, grade_bands=((3, 1), (5, 2))
    )
    assert load_rules(None) == DEFAULT_RULES


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("crime_ofset = 5", "unknown rule"),
        ("crime_offset = '5'", "like 1000"),
        ("nulls_match = 1", "like False"),
    ],
)
def test_invalid_rules_file_is_rejected(rules_file, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_rules(rules_file(text))


def test_cli_merge_applies_rules_file(rules_file, tmp_path, warehouse):
    tables = {
        police.LOCATION: [(1, "ely", 3)],
        police.REPORTER: [(2, "bo", "1 Mill Row")],
        police.REGISTER: [
            (1, parse_timestamp("2024-01-01 10:00:00"), "open", None, 1, 2, None)
        ],
    }
    rules_path = rules_file(
        "crime_offset = 5_000_000_000\nwitness_offset = 70\nstatement_location = 'Highlands'"
    )
    data_dir = write_extracts(tmp_path / "in", tables)
    cli.main(
        [
            "run_integration",
            data_dir,
            "--master-dir",
            warehouse.location,
            "--rules-file",
            rules_path,
        ]
    )
    assert bag(warehouse.read(police.STATEMENT)) == bag(
        [(5_000_000_001, 72, "Initial Report", "Highlands")]
    )


def test_step_and_stream_apply_rules_file_and_stream_rejects_changed_rules(
    spark, rules_file, tmp_path, out_dir
):
    data_dir = write_extracts(
        tmp_path / "in", {police.REPORTER: [(2, "bo", "1 Mill Row")]}
    )
    rules_path = rules_file("witness_offset = 70")
    expected = bag([(72, "Bo", "1 Mill Row", 800)])
    assert bag(integrate_witnesses(spark, data_dir, rules_file=rules_path)) == expected
    assert (
        bag(stream_integrate_witnesses(spark, data_dir, out_dir, rules_file=rules_path))
        == expected
    )
    with pytest.raises(ValueError, match="other settings"):
        stream_integrate_witnesses(spark, data_dir, out_dir)
