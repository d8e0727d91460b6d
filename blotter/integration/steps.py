"""The eight insert-only steps of the standard merge. Each function returns the rows to insert into its table.

The steps join on the columns the two databases share, which are often natural keys rather than ids. ``audit``
reports the resulting mismatches for a given source, and ``strict`` provides a merge with stricter steps.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null
from blotter.functions.dates import add_days
from blotter.functions.keys import offset_key
from blotter.functions.text import (
    clean_name,
    full_name,
    match_key,
    title_case,
    trim_to_null,
)
from blotter.integration.rules import (
    DEFAULT_RULES,
    MergeRules,
    closing_date,
    master_status,
)
from blotter.operators.aggregates import union_by_name, distinct_values
from blotter.operators.id_sets import build_id_set, subtract_ids
from blotter.operators.joins import (
    anti_join,
    anti_join_null_aware,
    inner_join,
    lookup_or_default,
    filter_by_foreign_keys,
    semi_join,
)
from blotter.operators.ordering import add_row_numbers
from blotter.runtime import checkpoint_dataframe
from blotter.sources import police
from blotter.sources.inputs import read_tables
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Load, Warehouse

WITNESS_MATCH_COLUMNS = ("witness_name", "witness_address")

SourceTables = Mapping[TableSpec, DataFrame]


def new_areas(
    regions: DataFrame, areas: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return regions whose id is not yet an area id. Ids are preserved; names are title-cased but not trimmed."""
    unmatched = anti_join(regions, areas, {"region_id": "area_id"}, rules.nulls_match)
    return unmatched.select(
        F.col("region_id").alias("area_id"),
        title_case("region_name").alias("area_name"),
    )


def new_crime_types(
    offences: DataFrame, crime_types: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return one crime type per distinct offence spelling not in the master, with ids assigned in sort order."""
    offence_types = distinct_values(offences, "offence_type").filter(
        F.col("offence_type") != ""
    )
    keyed = offence_types.withColumn("match_key", match_key("offence_type"))
    unmatched = anti_join(
        keyed, select_crime_type_keys(crime_types), "match_key", rules.nulls_match
    )
    numbered = add_row_numbers(
        unmatched, "crime_type_id", ["offence_type"], base=rules.crime_type_base
    )
    return numbered.select(
        "crime_type_id", clean_name("offence_type").alias("crime_type_desc")
    )


def new_stations(
    locations: DataFrame, stations: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return a station for each location whose offset id is not in the master.

    By default this follows SQL ``NOT IN`` semantics: a null station id in the master could match any candidate,
    so no rows are returned.
    """
    candidates = locations.select(
        rules.station_id.alias("station_id"),
        clean_name("city_name").alias("station_name"),
        F.col("region_id").alias("fk1_area_id"),
    )
    if rules.nulls_match:
        return anti_join(candidates, stations, "station_id", null_safe=True).distinct()
    return anti_join_null_aware(candidates, stations, "station_id").distinct()


def new_employees(
    officers: DataFrame, employees: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return officers whose full name does not exactly match a stored employee name."""
    candidates = officers.select(
        offset_key("officer_id", rules.officer_offset).alias("emp_id"),
        full_name("first_name", "middle_name", "last_name").alias("emp_name"),
        rules.grade.alias("emp_grade"),
    )
    return anti_join(candidates, employees, "emp_name", rules.nulls_match)


def new_witnesses(
    reporters: DataFrame, witnesses: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return reporters whose cleaned name and trimmed address do not exactly match a stored witness."""
    return anti_join(
        as_witnesses(reporters, rules),
        witnesses,
        WITNESS_MATCH_COLUMNS,
        rules.nulls_match,
    )


def new_crimes(
    register: DataFrame,
    locations: DataFrame,
    offences: DataFrame,
    crime_types: DataFrame,
    stations: DataFrame,
    crimes: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one master row per new report and offence, excluding reports with an unknown location.

    The type is looked up by offence text and the station by city name, using the lowest matching id. Both lookups
    run before the join to the register, so the largest table is never shuffled on a string key.
    """
    return new_crimes_from_lookup(
        register,
        build_station_lookup(locations, stations, rules),
        offences,
        crime_types,
        crimes,
        rules,
    )


def build_station_lookup(
    locations: DataFrame, stations: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Map each location row's ``location_id`` to the ``station_id`` assigned to its crimes."""
    cities = locations.select(
        "location_id", clean_name("city_name").alias("station_name")
    )
    return lookup_or_default(
        cities, stations, "station_name", "station_id", rules.default_station
    ).drop("station_name")


def new_crimes_from_lookup(
    register: DataFrame,
    station_lookup: DataFrame,
    offences: DataFrame,
    crime_types: DataFrame,
    crimes: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute ``new_crimes`` from a ``build_station_lookup`` result, filtering reports before the offence fan-out."""
    type_lookup = lookup_or_default(
        select_offence_keys(offences),
        select_crime_type_keys(crime_types),
        "match_key",
        "crime_type_id",
    )
    # Add a placeholder for each crime without offences to allow an inner join, where Spark handles skew on both sides.
    type_lookup = union_by_name(
        [
            type_lookup.filter(all_not_null("crime_id")),
            subtract_ids(register, offences, "crime_id"),
        ]
    )
    reports = inner_join(
        _filter_new_report_times(register, crimes, rules), station_lookup, "location_id"
    )
    return inner_join(reports, type_lookup, "crime_id", null_safe=True).select(
        rules.crime_id.alias("reported_crime_id"),
        F.col("reported_date").alias("date_reported"),
        master_status().alias("crime_status"),
        closing_date().alias("date_closed"),
        F.coalesce("crime_type_id", F.lit(rules.default_crime_type)).alias(
            "fk1_crime_type_id"
        ),
        F.col("station_id").alias("fk2_station_id"),
    )


def new_crime_ids(
    register: DataFrame,
    locations: DataFrame,
    crimes: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ids that ``new_crimes`` would insert, without the cost of the type and station lookups."""
    new_reports = semi_join(
        _filter_new_report_times(register, crimes, rules), locations, "location_id"
    )
    return new_reports.select(rules.crime_id.alias("reported_crime_id"))


def new_statements(
    register: DataFrame,
    crimes: DataFrame,
    witnesses: DataFrame,
    statements: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return an initial statement per report whose crime and reporter are in the master but not yet linked."""
    parents = [
        (crimes, {"s_reported_crime_id": "reported_crime_id"}),
        (witnesses, {"d_witness_id": "witness_id"}),
    ]
    links = filter_by_foreign_keys(select_reporter_links(register, rules), parents)
    return anti_join(links, statements, police.STATEMENT.primary_key).withColumns(
        rules.statement_labels
    )


def new_allocations(
    register: DataFrame,
    crimes: DataFrame,
    employees: DataFrame,
    allocations: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return an allocation per report whose crime and officer are in the master but not yet linked.

    The report's officer is recorded as the lead officer.
    """
    links = register.select(
        rules.crime_id.alias("s_reported_crime_id"),
        rules.allocated_emp_id.alias("d_emp_id"),
        "reported_date",
        "closed_date",
    )
    parents = [
        (crimes, {"s_reported_crime_id": "reported_crime_id"}),
        (employees, {"d_emp_id": "emp_id"}),
    ]
    new_links = anti_join(
        filter_by_foreign_keys(links, parents),
        allocations,
        police.ALLOCATION.primary_key,
    )
    return as_allocations(new_links, rules)


def as_allocations(links: DataFrame, rules: MergeRules = DEFAULT_RULES) -> DataFrame:
    """Convert crime-employee pairs and their report dates to the master allocation schema."""
    return links.select(
        "s_reported_crime_id",
        "d_emp_id",
        F.lit(rules.work_desc).alias("work_desc"),
        F.col("d_emp_id").alias("lead_police_officer"),
        F.col("reported_date").alias("work_start_date"),
        F.coalesce(
            "closed_date", add_days("reported_date", rules.default_work_days)
        ).alias("work_end_date"),
    )


def as_witnesses(reporters: DataFrame, rules: MergeRules = DEFAULT_RULES) -> DataFrame:
    """Convert reporters with a non-null id to the master witness schema."""
    return reporters.filter(all_not_null("reporter_id")).select(
        rules.witness_id.alias("witness_id"),
        clean_name("reporter_name").alias("witness_name"),
        trim_to_null("address").alias("witness_address"),
        F.lit(rules.witness_type).cast("long").alias("witness_type_id"),
    )


def select_reporter_links(
    register: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Select the offset crime id and offset reporter id of each report."""
    return register.select(
        rules.crime_id.alias("s_reported_crime_id"),
        rules.witness_id.alias("d_witness_id"),
    )


def select_offence_keys(offences: DataFrame) -> DataFrame:
    """Select each offence's ``crime_id`` and the ``match_key`` of its text."""
    return offences.select("crime_id", match_key("offence_type").alias("match_key"))


def select_crime_type_keys(crime_types: DataFrame) -> DataFrame:
    """Select each crime type's ``crime_type_id`` and the ``match_key`` of its description."""
    return crime_types.select(
        "crime_type_id", match_key("crime_type_desc").alias("match_key")
    )


def _filter_new_report_times(
    register: DataFrame, crimes: DataFrame, rules: MergeRules
) -> DataFrame:
    """Keep reports not in the master, matching only on report time as the databases assign crime ids independently."""
    return anti_join(
        register, crimes, {"reported_date": "date_reported"}, rules.nulls_match
    )


class ParentIds:
    """Cache of master table id sets, shared by the steps of a merge for their foreign key checks.

    A step reads all its parents from this cache. If one set were materialized before another, Spark could shuffle
    the step's rows for the later join before discovering that the set is small enough to broadcast.
    """

    def __init__(self, master: Warehouse):
        self._master = master
        self._sets: dict[tuple[Load, ...], DataFrame] = {}

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the cached ``build_id_set`` result for the table's current state."""
        loads = tuple(self._master.loads(spec))
        if loads not in self._sets:
            self._sets[loads] = checkpoint_dataframe(
                build_id_set(self._master.read(spec), spec.primary_key[0])
            )
        return self._sets[loads]


@dataclass(frozen=True)
class Step:
    """A merge step that inserts ``new_rows(*sources, *parents, target, rules)`` into a master table.

    ``id_map`` is an idempotent step that runs first and records the ids to assign to the new rows.
    A step with ``ids_only`` only checks that its parents exist, so a full merge passes it id sets from
    ``ParentIds``.
    """

    target: TableSpec
    new_rows: Callable[..., DataFrame]
    sources: tuple[TableSpec, ...]
    parents: tuple[TableSpec, ...] = ()
    id_map: "Step | None" = None
    ids_only: bool = False

    @property
    def name(self) -> str:
        """The identifier of this step in persisted runs."""
        return self.new_rows.__name__

    def preview(
        self, spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
    ) -> DataFrame:
        """Return the target table as it would be after only this step, reading both databases from ``data_dir``."""
        *inputs, target = read_tables(
            spark, data_dir, *self.sources, *self.parents, self.target
        )
        return target.union(self._additions(*inputs, target, rules=rules))

    def apply(
        self,
        source: SourceTables,
        master: Warehouse,
        rules: MergeRules = DEFAULT_RULES,
        tag: str = "",
        id_cache: ParentIds | None = None,
    ) -> DataFrame:
        """Compare the source with the current master, commit the new rows and return them."""
        if self.id_map:
            if not master.exists(self.id_map.target):
                master.create(self.id_map.target)
            self.id_map.apply(source, master, rules)
        sources = (source[spec] for spec in self.sources)
        parents = map(
            id_cache.read if id_cache and self.ids_only else master.read, self.parents
        )
        rows = self._additions(
            *sources, *parents, master.read(self.target), rules=rules
        )
        return master.append(self.target, rows, tag)

    def _additions(self, *tables: DataFrame, rules: MergeRules) -> DataFrame:
        rows = self.target.conform(self.new_rows(*tables, rules))
        return rows.distinct() if rules.drop_repeats else rows


def read_source(
    spark: SparkSession, location: str, steps: Iterable[Step]
) -> SourceTables:
    """Read all source tables up front, so every step sees the same files and a missing column fails fast."""
    specs = list(dict.fromkeys(spec for step in steps for spec in step.sources))
    return dict(zip(specs, read_tables(spark, location, *specs), strict=True))


AREAS = Step(police.AREA, new_areas, (police.REGION,))
CRIME_TYPES = Step(police.CRIME_TYPE, new_crime_types, (police.OFFENCE,))
STATIONS = Step(police.STATION, new_stations, (police.LOCATION,))
EMPLOYEES = Step(police.EMPLOYEE, new_employees, (police.OFFICER,))
WITNESSES = Step(police.WITNESS, new_witnesses, (police.REPORTER,))
CRIMES = Step(
    police.CRIME,
    new_crimes,
    (police.REGISTER, police.LOCATION, police.OFFENCE),
    (police.CRIME_TYPE, police.STATION),
)
STATEMENTS = Step(
    police.STATEMENT,
    new_statements,
    (police.REGISTER,),
    (police.CRIME, police.WITNESS),
    ids_only=True,
)
ALLOCATIONS = Step(
    police.ALLOCATION,
    new_allocations,
    (police.REGISTER,),
    (police.CRIME, police.EMPLOYEE),
    ids_only=True,
)

# Dependency order: parent tables are loaded before the tables that reference them.
STANDARD_STEPS = (
    AREAS,
    CRIME_TYPES,
    STATIONS,
    EMPLOYEES,
    WITNESSES,
    CRIMES,
    STATEMENTS,
    ALLOCATIONS,
)
