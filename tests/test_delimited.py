"""Tests for writing and ingesting CSV extracts. The malformed records are synthetic."""

import pytest

from blotter.integration.jobs import integrate_crime_types
from blotter.integration.sql import NEW_CRIME_TYPES
from blotter.sources.delimited import ingest_csv, ingest_extract, write_extract
from blotter.sources.inputs import read_table
from blotter.sources.police import CRIME_TYPE, OFFENCE, REGISTER
from tests.records import parse_timestamp
from tests.support import bag, get_expected_rows, make_df

HEADER = ",".join(REGISTER.columns)
EDGE_CASE_TEXTS = [
    " padded ",
    "  ",
    "tab\t",
    "a,b",
    'say "no"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "windows\r\nbreak",
    "bare\rreturn",
    "\n",
    "#hash",
    "null",
    "\x00",
    "nul\x00inside",
    "\r",
    "\\N",
    "Caerŵyn\u00a0𝔉",
    "\ufeffmark",
    "x" * 100_000,
]


def write_csv_lines(tmp_path, *lines, line_end="\n"):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "register.csv").write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    return str(csv_dir)


@pytest.mark.parametrize("files", [1, len(EDGE_CASE_TEXTS)])
def test_csv_round_trip_preserves_all_values(spark, tmp_path, out_dir, files):
    reported_at = parse_timestamp("2021-03-28 01:30:00.000001")
    rows = [
        (2**40 + i, reported_at, text, None, -1, None, i)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 7] * 2
    write_extract(
        make_df(spark, REGISTER, rows).repartition(files), str(tmp_path / "csv")
    )
    assert bag(ingest_csv(spark, str(tmp_path / "csv"), out_dir)) == bag(
        [(*row, None) for row in rows]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_records_are_quarantined_with_raw_values(
    warehouse, tmp_path, line_end
):
    lines = [
        "1,2020-01-01 10:00:00,Open,,3,4,5",
        "2,soon,Open,,n/a,4,5",
        "3,,,,1.5,,",
        "4,,Open",
        "5,,,,,,,extra",
    ]
    csv_dir = write_csv_lines(tmp_path, HEADER, *lines, line_end=line_end)
    accepted_df, quarantined_df = ingest_extract(warehouse, csv_dir, REGISTER)
    assert bag(accepted_df) == bag(
        [(1, parse_timestamp("2020-01-01 10:00:00"), "Open", None, 3, 4, 5)]
    )
    assert bag(
        quarantined_df.select("crime_id", "reported_date", "location_id", "bad_columns")
    ) == bag(
        [
            ("2", "soon", "n/a", "reported_date,location_id"),
            ("3", None, "1.5", "location_id"),
            ("4", None, None, "malformed_record"),
            ("5", None, None, "malformed_record"),
        ]
    )


def test_reordered_header_raises_error(warehouse, tmp_path):
    csv_dir = write_csv_lines(
        tmp_path, ",".join(reversed(REGISTER.columns)), "1,2,3,,Open,,4"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        ingest_extract(warehouse, csv_dir, REGISTER)
    assert warehouse.table_names() == []


def test_merge_step_runs_on_tables_ingested_from_csv(
    spark, hostile_dir, tmp_path, out_dir
):
    for spec in (OFFENCE, CRIME_TYPE):
        write_extract(read_table(spark, hostile_dir, spec), str(tmp_path / spec.name))
        ingest_csv(spark, str(tmp_path / spec.name), out_dir, spec.name)
    assert bag(integrate_crime_types(spark, out_dir)) == get_expected_rows(
        hostile_dir, NEW_CRIME_TYPES
    )
