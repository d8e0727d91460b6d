"""Persisted mappings from source officer and crime ids to master ids.

An offset id may collide with an unrelated record, so the strict merge resolves each record's master id once and
persists it before inserting the record. Downstream steps, later deliveries and restarts all reuse that mapping.
``source_id`` is the offset id, which keeps ids from different regional sources distinct.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import null_unless, all_not_null
from blotter.functions.keys import offset_key
from blotter.integration import repairs
from blotter.integration.rules import MergeRules
from blotter.operators.aggregates import union_by_name
from blotter.operators.joins import (
    anti_join,
    broadcast_if_small,
    lookup,
    lookup_or_default,
    semi_join,
)
from blotter.operators.ordering import add_row_numbers
from blotter.runtime import checkpoint_dataframe
from blotter.sources.police import INT, TEXT
from blotter.sources.spec import TableSpec

OFFICER_MAP = TableSpec(
    "officer_crosswalk", {"source_id": INT, "name_key": TEXT, "master_id": INT}
)
CRIME_MAP = TableSpec(
    "crime_crosswalk", {"source_id": INT, "master_id": INT}, primary_key=("source_id",)
)

_TIME_AND_STATION = ("date_reported", "fk2_station_id")
# Broadcast up to this many crimes that exist in the master under another id, to avoid shuffling the rest.
_MAX_BROADCAST_MATCHES = 100_000


def get_named_officers(officers: DataFrame, rules: MergeRules) -> DataFrame:
    """Return ``source_id``, ``name_key`` and ``emp_grade`` for each officer row with an id and a name."""
    source_id = offset_key("officer_id", rules.officer_offset).alias("source_id")
    keyed_officers = officers.select(
        source_id, repairs.officer_name_key(), rules.grade.alias("emp_grade")
    )
    return keyed_officers.filter(all_not_null("source_id", "name_key"))


def map_officers(
    officers: DataFrame, employees: DataFrame, id_map: DataFrame, rules: MergeRules
) -> DataFrame:
    """Map unmapped officers to the lowest employee id with the same name, or to one new surrogate key per name."""
    unmapped = anti_join(
        get_named_officers(officers, rules), id_map, ["source_id", "name_key"]
    ).drop("emp_grade")
    existing = union_by_name(
        [
            employees.select(
                F.col("emp_id").alias("master_id"), repairs.name_key("emp_name")
            ),
            id_map,
        ]
    )
    matched = checkpoint_dataframe(
        lookup_or_default(unmapped.distinct(), existing, "name_key", "master_id")
    )
    return _assign_surrogate_keys(matched, "name_key", taken=existing)


def map_crimes(
    register: DataFrame,
    locations: DataFrame,
    stations: DataFrame,
    crimes: DataFrame,
    id_map: DataFrame,
    rules: MergeRules,
) -> DataFrame:
    """Map each unmapped crime with a report time and a known location to a unique master id.

    A crime first matches a master crime on its offset id and any of its report times, then an unclaimed one on
    time and station. An unmatched crime keeps its offset id if that is unused, or else gets a new surrogate key.
    """
    reports = repairs.deduplicate_reports(register, locations, stations, rules)
    reports = reports.select(
        F.col("reported_crime_id").alias("source_id"), *_TIME_AND_STATION
    )
    master = crimes.withColumnRenamed("reported_crime_id", "master_id")
    source_keys = register.select(
        rules.crime_id.alias("master_id"), F.col("reported_date").alias("date_reported")
    )
    imported = checkpoint_dataframe(
        semi_join(source_keys, master, source_keys.columns).select("master_id")
    )
    taken = union_by_name([master.select("master_id"), id_map.select("master_id")])

    unmapped = checkpoint_dataframe(
        anti_join(
            _flag_existing_ids(reports, master, imported, id_map), id_map, "source_id"
        )
    )

    unclaimed = anti_join(
        master, imported.union(id_map.select("master_id")), "master_id"
    )
    master_candidates = unclaimed.groupBy(*_TIME_AND_STATION).agg(
        F.min("master_id").alias("twin_id")
    )
    source_candidates = (
        unmapped.filter(~F.col("is_imported"))
        .groupBy(*_TIME_AND_STATION)
        .agg(F.min("source_id").alias("source_id"))
    )
    matches = source_candidates.join(master_candidates, list(_TIME_AND_STATION)).select(
        "source_id", "twin_id"
    )
    unmapped = unmapped.join(
        broadcast_if_small(matches, _MAX_BROADCAST_MATCHES), "source_id", "left"
    )
    master_id = F.coalesce(
        "twin_id", null_unless("source_id", F.col("is_imported") | ~F.col("is_taken"))
    )
    return _assign_surrogate_keys(
        checkpoint_dataframe(
            unmapped.select("source_id", master_id.alias("master_id"))
        ),
        "source_id",
        taken,
    )


def _flag_existing_ids(
    reports: DataFrame, master: DataFrame, imported: DataFrame, id_map: DataFrame
) -> DataFrame:
    """Flag whether each ``source_id`` is used as a master id (``is_taken``) or imported but unmapped (``is_imported``).

    Deduplication has already partitioned the reports by that id, one row each, so a plain join avoids reshuffling them.
    """
    master_only, unmapped_import, mapped = range(3)
    ids_by_usage = {master_only: master, unmapped_import: imported, mapped: id_map}
    id_usage = union_by_name(
        ids.select("master_id", F.lit(usage).alias("use"))
        for usage, ids in ids_by_usage.items()
    )
    id_usage = id_usage.groupBy(F.col("master_id").alias("source_id")).agg(
        F.max("use").alias("use")
    )
    flags = {
        "is_imported": F.col("use").eqNullSafe(unmapped_import),
        "is_taken": all_not_null("use"),
    }
    return reports.join(id_usage, "source_id", "left").withColumns(flags).drop("use")


def _assign_surrogate_keys(
    entries: DataFrame, natural_key: str, taken: DataFrame
) -> DataFrame:
    """Assign a new ``master_id`` to each ``natural_key`` without one, above all ids in ``entries`` and ``taken``."""
    max_id = union_by_name([entries, taken]).agg(F.max("master_id")).first()[0] or 0
    unmatched = entries.filter(F.col("master_id").isNull()).drop("master_id")
    new_ids = add_row_numbers(
        unmatched.select(natural_key).distinct(),
        "master_id",
        [natural_key],
        base=max_id,
    )
    return union_by_name(
        [
            entries.filter(all_not_null("master_id")),
            lookup(unmatched, new_ids, natural_key),
        ]
    )
