"""Merge configuration. Each additional regional source needs its own id offsets and labels."""

import json
import tomllib
from dataclasses import asdict, dataclass
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.conditions import bucketize, null_unless, recode
from blotter.functions.keys import offset_key
from blotter.functions.text import match_key
from blotter.sources.police import CLOSED, OPEN


@dataclass(frozen=True)
class MergeRules:
    """Rules for mapping source records to master records. The properties are expressions over source columns."""

    # Offsets added to source ids, and the base id after which new crime types are numbered.
    crime_offset: int = 1000
    station_offset: int = 1000
    officer_offset: int = 2000
    witness_offset: int = 500
    crime_type_base: int = 500

    # Default master codes for values missing from the source. Witness type 800 is an outside observer.
    default_crime_type: int = 110
    default_station: int = 22
    witness_type: int = 800

    # (maximum rank, grade) bands, and the fallback grade for out-of-range or null ranks.
    grade_bands: tuple[tuple[int, int], ...] = ((2, 1), (4, 3))
    default_grade: int = 5

    # Labels for generated link rows, and the allocation duration for crimes without a closing date.
    statement_type: str = "Initial Report"
    statement_location: str = "Wales"
    work_desc: str = "Wales Crime Investigation"
    default_work_days: int = 30

    # By default, null match keys never match, so their rows are reinserted on every run.
    nulls_match: bool = False
    # By default, new rows are not deduplicated within a run.
    drop_repeats: bool = False

    @classmethod
    def from_json(cls, text: str) -> "MergeRules":
        """Deserialize rules produced by ``to_json``."""
        fields = json.loads(text)
        return cls(**fields | {"grade_bands": tuple(map(tuple, fields["grade_bands"]))})

    def to_json(self) -> str:
        """Serialize the rules as single-line JSON."""
        return json.dumps(asdict(self))

    @property
    def crime_id(self) -> Column:
        return offset_key("crime_id", self.crime_offset)

    @property
    def station_id(self) -> Column:
        return offset_key("location_id", self.station_offset)

    @property
    def allocated_emp_id(self) -> Column:
        return offset_key("police_id", self.officer_offset)

    @property
    def witness_id(self) -> Column:
        return offset_key("reporter_id", self.witness_offset)

    @property
    def grade(self) -> Column:
        return bucketize("officer_rank", self.grade_bands, self.default_grade).cast(
            "long"
        )

    @property
    def statement_labels(self) -> dict[str, Column]:
        return {
            "statement_type": F.lit(self.statement_type),
            "statement_location": F.lit(self.statement_location),
        }


DEFAULT_RULES = MergeRules()


def load_rules(path: str | None) -> MergeRules:
    """Return the default rules with overrides from the TOML file at ``path``, if given.

    Unknown fields and values of the wrong type raise ``ValueError``, because a merge cannot be rolled back.
    """
    overrides = tomllib.loads(Path(path).read_text("utf-8")) if path else {}
    defaults = asdict(DEFAULT_RULES)
    if isinstance(overrides.get("grade_bands"), list):
        overrides["grade_bands"] = tuple(
            (rank, grade) for rank, grade in overrides["grade_bands"]
        )
    for name, value in overrides.items():
        if name not in defaults:
            raise ValueError(
                f"{path}: unknown rule {name!r}; choose from {', '.join(defaults)}"
            )
        if type(value) is not type(defaults[name]):
            raise ValueError(
                f"{path}: {name} must be a value like {defaults[name]!r}, not {value!r}"
            )
    return MergeRules(**overrides)


def master_status() -> Column:
    """Map a register row's free-text status to a master status. Anything other than closed maps to open."""
    return recode(match_key("crime_status"), {CLOSED: CLOSED}, OPEN)


def is_closed() -> Column:
    """Return whether a register row's status is closed; never null."""
    return master_status() == CLOSED


def closing_date() -> Column:
    """Return a register row's closing date, or null if its status is not closed."""
    return null_unless("closed_date", is_closed())


def status_aggregates() -> list[Column]:
    """Return aggregates for ``crime_status`` and ``date_closed``. A crime is closed if any of its register rows is."""
    return [
        F.when(F.bool_or(is_closed()), CLOSED).otherwise(OPEN).alias("crime_status"),
        F.max(closing_date()).alias("date_closed"),
    ]
