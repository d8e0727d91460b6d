"""Streaming merges of crimes, witnesses and statements into the master tables."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null
from blotter.functions.dates import to_day
from blotter.functions.text import empty_to_null
from blotter.integration.rules import DEFAULT_RULES, MergeRules
from blotter.integration.steps import (
    WITNESS_MATCH_COLUMNS,
    as_witnesses,
    new_crimes_from_lookup,
    select_reporter_links,
    build_station_lookup,
)
from blotter.operators.aggregates import union_by_name
from blotter.operators.joins import anti_join, flag_matches
from blotter.operators.narrowing import narrow_to
from blotter.runtime import checkpoint_dataframe
from blotter.sources.police import (
    CRIME,
    CRIME_TYPE,
    INT,
    STATEMENT,
    STATION,
    TEXT,
    TIME,
    WITNESS,
)
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import REPLACE, Warehouse
from blotter.streaming.arrivals import process_available_batches, get_stream_tag_prefix

TIMES_BEFORE_STREAM = TableSpec(
    "times_before_stream", {"day": "date", "date_reported": TIME}, sort_by="day"
)
LOCATION_STATIONS = TableSpec(
    "location_stations", {"location_id": INT, "station_id": INT}, sort_by="location_id"
)
WITNESS_HASH_INDEX = TableSpec(
    "known_people",
    {"person_hash": INT, "witness_name": TEXT, "witness_address": TEXT},
    sort_by="person_hash",
)
SEEN_REPORTERS = TableSpec(
    "arrived_reporters", {"reporter_id": INT}, sort_by="reporter_id"
)
PENDING_REPORTS = TableSpec("waiting_reports", {"crime_id": INT, "reporter_id": INT})

# Load tag for the one-time writes that precede the first batch of crimes.
START_TAG = "stream.crimes.start"


def merge_crimes(
    register: DataFrame,
    locations: DataFrame,
    offences: DataFrame,
    master: Warehouse,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the register stream into the master crime table and return the rows added across all runs.

    Reports are deduplicated only against a snapshot of the master's timestamps, taken when the stream first started.
    Otherwise, whether two reports with the same timestamp are both added would depend on batch boundaries.
    """
    stream_name = "crimes"
    pin_rules(master, stream_name, rules)
    crime_types = master.read(CRIME_TYPE)
    master_times = master.read(CRIME).withColumn("day", to_day("date_reported"))
    snapshot_times = master.replace(TIMES_BEFORE_STREAM, master_times, START_TAG)

    @cache
    def get_station_lookup() -> DataFrame:
        """Build the station lookup lazily on the first batch and reuse it for the rest of this run."""
        return master.replace(
            LOCATION_STATIONS,
            build_station_lookup(locations, master.read(STATION), rules),
        )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        batch_offences = narrow_to(offences, batch_df, "crime_id")
        batch_stations = narrow_to(get_station_lookup(), batch_df, "location_id")
        batch_times = batch_df.select(to_day("reported_date"), "reported_date").toDF(
            *snapshot_times.columns
        )
        existing_times = narrow_to(snapshot_times, batch_times, snapshot_times.columns)
        new_crimes = new_crimes_from_lookup(
            batch_df, batch_stations, batch_offences, crime_types, existing_times, rules
        )
        master.append(CRIME, new_crimes, tag)

    process_available_batches(register, master, stream_name, write_batch)
    return _read_rows_added_by_stream(stream_name, master, CRIME)


def merge_witnesses(
    reporters: DataFrame, master: Warehouse, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Append new witnesses, deduplicated by name and address (null-safe); return the rows added across all runs."""
    stream_name = "witnesses"
    pin_rules(master, stream_name, rules)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        candidates = as_witnesses(batch_df, rules).groupBy(
            *WITNESS_MATCH_COLUMNS, "witness_type_id"
        )
        candidates = checkpoint_dataframe(
            candidates.agg(F.min("witness_id").alias("witness_id"))
        )
        existing_witnesses = narrow_to(
            _refresh_witness_hash_index(master),
            _add_person_hash(candidates),
            "person_hash",
        )
        master.append(
            WITNESS,
            anti_join(
                candidates, existing_witnesses, WITNESS_MATCH_COLUMNS, null_safe=True
            ),
            tag,
        )

    process_available_batches(reporters, master, stream_name, write_batch)
    return _read_rows_added_by_stream(stream_name, master, WITNESS)


def link_statements(
    register: DataFrame,
    reporters: DataFrame,
    master: Warehouse,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Append a statement for each report once its reporter has arrived; return the rows added across all runs."""
    stream_name = "statements"
    pin_rules(master, stream_name, rules)
    combined_stream = union_by_name(
        [
            register.filter(all_not_null("crime_id", "reporter_id")).select(
                "crime_id", "reporter_id"
            ),
            reporters.filter(all_not_null("reporter_id")).select("reporter_id"),
        ]
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        master.append(
            SEEN_REPORTERS, batch_df.filter(~all_not_null("crime_id")).distinct(), tag
        )
        reports = union_by_name(
            [
                batch_df.filter(all_not_null("crime_id")),
                master.read_or_empty(PENDING_REPORTS),
            ]
        )
        seen_reporters = narrow_to(master.read(SEEN_REPORTERS), reports, "reporter_id")
        reports = checkpoint_dataframe(
            flag_matches(reports.distinct(), seen_reporters, "reporter_id", "is_ready")
        )

        links = select_reporter_links(reports.filter("is_ready"), rules)
        existing_links = narrow_to(master.read(STATEMENT), links, STATEMENT.primary_key)
        new_links = anti_join(links, existing_links, STATEMENT.primary_key)
        master.append(STATEMENT, new_links.withColumns(rules.statement_labels), tag)
        # Remove a report from the pending table only after its statement is committed.
        master.replace(PENDING_REPORTS, reports.filter(~F.col("is_ready")), tag)

    process_available_batches(combined_stream, master, stream_name, write_batch)
    return _read_rows_added_by_stream(stream_name, master, STATEMENT)


def pin_rules(master: Warehouse, stream_name: str, rules: MergeRules) -> None:
    """Pin a stream to its initial merge rules so that all its rows use the same ID offsets."""
    master.pin(f"stream.{stream_name}", rules.to_json())


def _refresh_witness_hash_index(master: Warehouse) -> DataFrame:
    """Update the witness hash index with unindexed loads from any writer, and return it."""
    indexed_tags = {load.tag for load in master.history(WITNESS_HASH_INDEX)}
    for load in master.loads(WITNESS):
        if (tag := f"witnesses.{load.number}") not in indexed_tags:
            write = master.replace if load.kind == REPLACE else master.append
            write(
                WITNESS_HASH_INDEX,
                _add_person_hash(master.read_loads(WITNESS, [load])),
                tag,
            )
    return master.read(WITNESS_HASH_INDEX)


def _add_person_hash(witnesses: DataFrame) -> DataFrame:
    match_keys = witnesses.select(
        *(empty_to_null(column).alias(column) for column in WITNESS_MATCH_COLUMNS)
    )
    return match_keys.withColumn("person_hash", F.xxhash64(*WITNESS_MATCH_COLUMNS))


def _read_rows_added_by_stream(
    stream_name: str, master: Warehouse, spec: TableSpec
) -> DataFrame:
    stream_loads = [
        load
        for load in master.history(spec)
        if load.tag.startswith(get_stream_tag_prefix(stream_name))
    ]
    return master.read_loads(spec, stream_loads)
