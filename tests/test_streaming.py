"""Tests that streaming output matches batch output regardless of micro-batch boundaries or failure points."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from blotter.integration.sql import NEW_CRIMES, REPORTERS_AS_WITNESSES
from blotter.mart.sql import VALIDATED_STATUSES
from blotter.sources import police
from blotter.streaming import jobs, merging, sql, tracking
from blotter.streaming.arrivals import process_available_batches, read_table_stream
from tests.records import append_extract_file, generate_edge_case_tables, write_extracts
from tests.support import bag, get_expected_rows, stopping_at


@pytest.fixture(scope="module")
def arrivals_dir(tmp_path_factory):
    """Return an input directory with two files per table and rows in random order."""
    tables = {
        spec: random.Random(0).sample(rows, len(rows))
        for spec, rows in generate_edge_case_tables(seed=3).items()
    }
    return write_extracts(tmp_path_factory.mktemp("arrivals"), tables, files=2)


@pytest.fixture
def stopped_and_resumed(spark, arrivals_dir, out_dir):
    """Provide a runner that streams one file per batch, injects a write failure and returns the result after restart."""

    def run(stream, table, write_number):
        with stopping_at(table.name, write_number), pytest.raises(
            StreamingQueryException, match="stopped while"
        ):
            stream(spark, arrivals_dir, out_dir, files_per_batch=1)
        return stream(spark, arrivals_dir, out_dir, files_per_batch=1)

    return run


@pytest.mark.parametrize(
    ("stream", "statement", "table", "write_number"),
    [
        (jobs.stream_integrate_crimes, NEW_CRIMES, police.CRIME, 3),
        (jobs.stream_link_statements, sql.RELEASED_STATEMENTS, police.STATEMENT, 3),
        (
            jobs.stream_link_statements,
            sql.RELEASED_STATEMENTS,
            merging.PENDING_REPORTS,
            1,
        ),
        (
            jobs.stream_current_case_state,
            sql.CURRENT_CASE_STATE,
            tracking.CASE_STATE,
            2,
        ),
        (
            jobs.stream_daily_region_reports,
            sql.DAILY_REGION_REPORTS,
            tracking.DAILY_REPORTS,
            2,
        ),
        (
            jobs.stream_daily_region_reports,
            sql.DAILY_REGION_REPORTS,
            tracking.COUNTED_CRIMES,
            1,
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_restart_does_not_lose_or_duplicate_rows(
    stopped_and_resumed, arrivals_dir, stream, statement, table, write_number
):
    assert bag(stopped_and_resumed(stream, table, write_number)) == get_expected_rows(
        arrivals_dir, statement
    )


def test_each_person_is_inserted_once_with_one_of_their_ids(
    stopped_and_resumed, arrivals_dir
):
    new_witnesses = stopped_and_resumed(
        jobs.stream_integrate_witnesses, police.WITNESS, 3
    )
    expected_sql = f"SELECT * EXCLUDE (witness_id) FROM ({sql.DISTINCT_NEW_WITNESSES})"
    assert bag(new_witnesses.drop("witness_id")) == get_expected_rows(
        arrivals_dir, expected_sql
    )
    assert bag(new_witnesses) <= get_expected_rows(arrivals_dir, REPORTERS_AS_WITNESSES)


def test_every_crime_is_routed_to_exactly_one_table(
    stopped_and_resumed, arrivals_dir, warehouse
):
    counts = stopped_and_resumed(
        jobs.stream_validate_statuses, tracking.STATUS_ROUTES["bad"], 2
    )
    assert bag(counts) == get_expected_rows(arrivals_dir, sql.STATUS_QUALITY)
    for verdict, spec in tracking.STATUS_ROUTES.items():
        expected_sql = f"SELECT crime_id, crime_status FROM ({VALIDATED_STATUSES}) WHERE verdict = '{verdict}'"
        assert bag(warehouse.read(spec).drop("date_reported")) == get_expected_rows(
            arrivals_dir, expected_sql
        )


def test_batch_replay_after_write_is_idempotent(spark, arrivals_dir, warehouse):
    tags = []

    def write_then_fail_once(batch_df, tag):
        warehouse.append(police.REGISTER, batch_df, tag)
        tags.append(tag)
        assert len(tags) > 1, "died after the write"

    register = read_table_stream(
        spark, arrivals_dir, police.REGISTER, files_per_batch=1
    )
    with pytest.raises(StreamingQueryException, match="died after the write"):
        process_available_batches(register, warehouse, "copy", write_then_fail_once)
    process_available_batches(register, warehouse, "copy", write_then_fail_once)
    assert tags[0] == tags[1] != tags[2]
    assert bag(warehouse.read(police.REGISTER)) == get_expected_rows(
        arrivals_dir, "FROM src_crime_register"
    )


def test_statement_stays_pending_across_runs_until_reporter_arrives(
    spark, tmp_path, out_dir
):
    report = (1, None, None, None, None, 7)
    data_dir = write_extracts(
        tmp_path / "in", {police.REGISTER: [report], police.REPORTER: [(8,)]}
    )
    assert jobs.stream_link_statements(spark, data_dir, out_dir).isEmpty()
    for spec, row in [(police.REPORTER, (7,)), (police.REGISTER, report)]:
        append_extract_file(tmp_path / "in", spec, [row])
        statements = jobs.stream_link_statements(spark, data_dir, out_dir)
        assert bag(statements) == bag([(1001, 507, "Initial Report", "Wales")])


def test_compaction_leaves_one_stored_row_per_crime(spark, hostile_dir, warehouse):
    register = read_table_stream(spark, hostile_dir, police.REGISTER, files_per_batch=1)
    tracking.track_case_state(register, warehouse, max_loads=2)
    assert bag(warehouse.read(tracking.CASE_STATE)) == get_expected_rows(
        hostile_dir, sql.CURRENT_CASE_STATE
    )
