"""Officer workload reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cases import is_closed_case, filter_valid_cases
from blotter.functions.conditions import all_not_null
from blotter.functions.dates import MICROS_PER_DAY, epoch_micros
from blotter.operators.aggregates import count_by
from blotter.operators.joins import lookup
from blotter.operators.ordering import rank_by_count, add_running_total


def caseloads(
    employees: DataFrame, allocations: DataFrame, crimes: DataFrame
) -> DataFrame:
    """Count each employee's assigned, open and led crimes, and rank employees by open crimes within their grade."""

    def get_assignments(employee_column: str) -> DataFrame:
        pairs = allocations.select(employee_column, "s_reported_crime_id").toDF(
            "emp_id", "reported_crime_id"
        )
        return pairs.filter(all_not_null(*pairs.columns)).distinct()

    open_flags = (
        filter_valid_cases(crimes)
        .groupBy("reported_crime_id")
        .agg(F.bool_and(~is_closed_case()).alias("is_open"))
    )
    assigned_counts = (
        lookup(get_assignments("d_emp_id"), open_flags, "reported_crime_id")
        .groupBy("emp_id")
        .agg(F.count("*").alias("crimes"), F.count_if("is_open").alias("open_crimes"))
    )
    led_counts = count_by(
        get_assignments("lead_police_officer"), ["emp_id"], "led_crimes"
    )
    grades = (
        employees.filter(all_not_null("emp_id"))
        .groupBy("emp_id")
        .agg(F.max("emp_grade").alias("emp_grade"))
    )
    workloads = grades.join(assigned_counts, "emp_id", "left").join(
        led_counts, "emp_id", "left"
    )
    workloads = workloads.fillna(0, ["crimes", "open_crimes", "led_crimes"])
    return rank_by_count(workloads, ["emp_grade"], "open_crimes", "grade_rank")


def peak_concurrency(allocations: DataFrame) -> DataFrame:
    """Compute each officer's peak concurrent allocations, when the peak was first reached, and total busy days.

    Concurrency changes only when a work period starts or ends, so it is a running total over those timestamps.
    """
    deltas = (
        _get_work_periods(allocations)
        .unpivot("emp_id", ["start", "end"], "edge", "instant")
        .groupBy("emp_id", "instant")
        .agg(
            F.count_if(F.col("edge") == "start").alias("starts"),
            F.count_if(F.col("edge") == "end").alias("ends"),
        )
        .select(
            "emp_id",
            "instant",
            "starts",
            (F.col("starts") - F.col("ends")).alias("change"),
        )
    )
    concurrency = add_running_total(deltas, ["emp_id"], "instant", "change", "load")

    # Busy time is the sum of the busy intervals' end timestamps (+1) minus their start timestamps (-1).
    boundary_sign = (F.col("load") == 0).cast("int") - (
        F.col("load") == F.col("change")
    ).cast("int")
    busy_micros = F.sum(
        (epoch_micros("instant") * boundary_sign).cast("decimal(20, 0)")
    ).cast("long")
    return concurrency.groupBy("emp_id").agg(
        F.sum("starts").alias("periods"),
        F.max("load").alias("peak_load"),
        F.min_by("instant", F.struct(-F.col("load"), "instant")).alias("peak_from"),
        (busy_micros / MICROS_PER_DAY).alias("busy_days"),
    )


def _get_work_periods(allocations: DataFrame) -> DataFrame:
    """Return distinct allocations with a positive duration. Null end dates default to the latest input timestamp."""
    max_timestamp = allocations.agg(
        F.greatest(F.max("work_start_date"), F.max("work_end_date"))
    ).scalar()
    return (
        allocations.filter(all_not_null("d_emp_id", "work_start_date"))
        .select("d_emp_id", "s_reported_crime_id", "work_start_date", "work_end_date")
        .distinct()
        .select(
            F.col("d_emp_id").alias("emp_id"),
            F.col("work_start_date").alias("start"),
            F.coalesce("work_end_date", max_timestamp).alias("end"),
        )
        .filter(F.col("end") > F.col("start"))
    )
