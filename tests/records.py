"""Small police record datasets for tests. All names, addresses and malformed strings are synthetic."""

import datetime
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.sources import police
from blotter.sources.spec import TableSpec

Rows = Sequence[tuple]

_ARROW_TYPES = {
    police.INT: pa.int64(),
    police.TEXT: pa.string(),
    police.TIME: pa.timestamp("us"),
}
FILE_TABLES = [
    spec
    for spec in (*police.SOURCE_TABLES, *police.MASTER_TABLES)
    if spec not in police.LISTED_TABLES
]


def parse_timestamp(text: str) -> datetime.datetime:
    """Parse an ISO 8601 string into a wall-clock (naive) datetime."""
    return datetime.datetime.fromisoformat(text)


def make_arrow_table(spec: TableSpec, rows: Rows) -> pa.Table:
    """Build an Arrow table with the schema of ``spec``, padding short rows with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(spec.columns, row, strict=False)) for row in rows], schema
    )


def append_extract_file(data_dir: Path, spec: TableSpec, rows: Rows) -> None:
    """Append a Parquet part file to the table's extract in ``data_dir``."""
    table_dir = data_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(spec, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_extracts(
    data_dir: Path, tables: Mapping[TableSpec, Rows], files: int = 1
) -> str:
    """Write the code lists and ``files`` part files for every other extract. Omitted tables are written empty."""
    code_rows = [
        (*row, spec.name)
        for spec in police.LISTED_TABLES
        for row in tables.get(spec, [])
    ]
    append_extract_file(data_dir, police.CODE_LISTS, code_rows)
    for spec in FILE_TABLES:
        for part in range(files):
            append_extract_file(data_dir, spec, tables.get(spec, [])[part::files])
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[TableSpec, Rows]:
    """Generate random tables from a few edge-case values, so nulls, ties, duplicates and collisions are common."""
    rng = random.Random(seed)

    def make_sampler(*values):
        return lambda: None if rng.random() < 0.08 else rng.choice(values)

    def make_id_sampler(*ranges):
        """Return a skewed sampler that draws the first id for about a third of the rows."""
        values = [value for id_range in ranges for value in id_range]
        return make_sampler(*values, *values[:1] * (len(values) // 2))

    def make_dirty_sampler(*texts):
        transforms = (
            str,
            str,
            str.upper,
            str.lower,
            " {} ".format,
            "{}\t".format,
            lambda text: text.replace(" ", "  "),
        )
        return make_sampler(
            "", "  ", *(transform(text) for text in texts for transform in transforms)
        )

    def generate_rows(num_rows, *samplers):
        rows = [tuple(sampler() for sampler in samplers) for _ in range(num_rows)]
        return rows + rng.choices(rows, k=num_rows // 8)

    # The base timestamps fall in London's spring DST gap, on a leap day and at a year boundary.
    base_times = [
        parse_timestamp("2021-03-28 01:30:00"),
        parse_timestamp("2020-02-29 12:00:00"),
        parse_timestamp("2021-12-31 23:59:59.999999"),
    ]
    if seed % 2 == 0:
        # Add a sentinel date for "unknown". It is a week before the Unix epoch, so some timestamps are negative.
        base_times.append(parse_timestamp("1969-12-25 00:00:00"))
    offsets = [
        datetime.timedelta(days=days, microseconds=micros)
        for days in (0, 1, 7, 14, 30, 91)
        for micros in (0, 1)
    ]
    timestamps = [base_time + offset for base_time in base_times for offset in offsets]
    any_time = make_sampler(*timestamps)
    master_time = make_sampler(*rng.sample(timestamps, 16))

    status = make_sampler(
        *["OPEN", "CLOSED"] * 5,
        " closed ",
        "Open",
        "Closed\t",
        "",
        " ",
        'no "case", see\nnotes ' * 2,
    )
    towns = (
        "Bala",
        "Ross-On-Wye",
        "St.Asaph'S End",
        "Caerŵyn",
        "3rd Ferry",
        "Llan Of Many Long Syllables",
        "Ely",
    )
    offences = (
        "Theft",
        "Thefts",
        "Thef",
        "Tneft",
        "Arson",
        "Café Fraud",
        "Cafe Fraud",
        "𝔉raud",
        "Fraud",
        "X",
    )
    long_offence = "Leaving A Gate Open Beside The Upper Sheep Pasture After Nightfall"
    name = make_dirty_sampler(
        "Ann Lee", "Anne Lee", "Ann Léa", "Bo O'Neil", "Bo Oneil", "Cy", "C"
    )
    address = make_dirty_sampler("1 Mill Row", "2 Mill Row", "Not Given")
    first_name = make_dirty_sampler("Ann", "Bo")
    middle_name = make_sampler("Jo", "", " ")
    last_name = make_dirty_sampler("Lee", "O'Neil")
    employee_name = make_dirty_sampler("Ann Jo Lee", "Ann Lee", "Bo  Lee")
    source_crime_id = make_id_sampler(range(1, 45), [97, 101, 97 * 101, -97])
    master_crime_id = make_id_sampler(range(1001, 1040), [2**40, -5, 0])
    area_id = make_id_sampler(range(1, 7))
    crime_type_id = make_id_sampler(range(101, 112), [502])
    station_id = make_id_sampler(range(20, 28), [1002])
    location_id = make_id_sampler(range(1, 14))
    witness_id = make_id_sampler(range(495, 530))
    employee_id = make_id_sampler(range(1996, 2009))

    stations = generate_rows(14, station_id, make_dirty_sampler(*towns[:6]), area_id)
    crime_types = generate_rows(
        16, crime_type_id, make_dirty_sampler(*offences[4:], "Handling Stolen Goods")
    )
    if seed % 2:
        # Make the keys unique and non-null so the mart accepts its dimensions and the merge can insert stations.
        stations = list({row[0]: row for row in stations if row[0]}.values())
        crime_types = list({row[0]: row for row in crime_types if row[0]}.values())
    return {
        police.REGION: generate_rows(
            8, make_id_sampler(range(4, 10)), make_dirty_sampler("North Moor", "Vale")
        ),
        police.LOCATION: generate_rows(
            16, location_id, make_dirty_sampler(*towns), area_id
        ),
        police.OFFENCE: generate_rows(
            120,
            source_crime_id,
            make_dirty_sampler(*offences, long_offence, long_offence[1:]),
        ),
        police.OFFICER: generate_rows(
            30,
            make_id_sampler(range(1, 12)),
            first_name,
            middle_name,
            last_name,
            make_sampler(-1, 2, 3, 4, 5),
        ),
        police.REPORTER: generate_rows(
            80, make_id_sampler(range(1, 50)), name, address
        ),
        police.REGISTER: generate_rows(
            160,
            source_crime_id,
            any_time,
            status,
            any_time,
            location_id,
            make_id_sampler(range(1, 55)),
            make_id_sampler(range(1, 14)),
        ),
        police.AREA: generate_rows(
            8, area_id, make_dirty_sampler("North Moor", "Coast And Outer Islands")
        ),
        police.CRIME_TYPE: crime_types,
        police.STATION: stations,
        police.EMPLOYEE: generate_rows(
            16, employee_id, employee_name, make_sampler(1, 3)
        ),
        police.WITNESS: generate_rows(
            40, witness_id, name, address, make_sampler(800, 801)
        ),
        police.CRIME: generate_rows(
            200,
            master_crime_id,
            master_time,
            status,
            any_time,
            crime_type_id,
            station_id,
        ),
        police.STATEMENT: generate_rows(
            40,
            master_crime_id,
            witness_id,
            make_sampler("First Account"),
            make_sampler("By Telephone"),
        ),
        police.ALLOCATION: generate_rows(
            90,
            master_crime_id,
            employee_id,
            make_sampler("Interviews", "Search"),
            employee_id,
            any_time,
            any_time,
        ),
    }
