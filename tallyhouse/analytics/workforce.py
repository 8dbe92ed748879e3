"""Workforce analytics: effective-dated department history and the headcount metrics derived from it."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    grouping_id,
    inline,
    isnull,
    lag,
    least,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    year,
)

from tallyhouse.functions.dates import (
    DateRange,
    completed_years,
    calendar_months_between,
)
from tallyhouse.functions.text import normalize_code, normalize_text
from tallyhouse.operators.intervals import to_interval, resolve_overlaps
from tallyhouse.plans.dimensions import assignments
from tallyhouse.plans.schema import DEFAULT_CALENDAR, DIM_EMPLOYEE
from tallyhouse.plans.warehouse import preview_table
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import generate_scratch_path
from tallyhouse.storage.table import save

VERSIONS_TABLE = "employee_department_versions"
REPORTING_DATE = DEFAULT_CALENDAR.last
AGE_BAND_YEARS = 10
TENURE_BAND_YEARS = 5


def department_versions(extracts: Extracts) -> DataFrame:
    """Build each employee's department history as numbered, non-overlapping SCD Type 2 versions.

    Overlapping assignments are resolved by latest start date, then highest department id. `valid_from`
    and `valid_to` are both inclusive, and `valid_to` is null for an open-ended version.
    """
    intervals = assignments(extracts).select(
        "employee_id", "department_id", *to_interval("start_date", "end_date")
    )
    return resolve_overlaps(intervals, "employee_id", "department_id").select(
        "employee_id",
        row_number()
        .over(Window.partitionBy("employee_id").orderBy("start"))
        .alias("version_no"),
        "department_id",
        col("start").alias("valid_from"),
        date_sub("stop", 1).alias("valid_to"),
    )


def versions_to_intervals(versions: DataFrame) -> DataFrame:
    """Convert versions to the interval format expected by `operators.intervals`."""
    return versions.select(
        "employee_id", "department_id", *to_interval("valid_from", "valid_to")
    )


def employees(extracts: Extracts) -> DataFrame:
    return extracts["employee"].withColumnRenamed("business_entity_id", "employee_id")


def demographics(dim_employee: DataFrame) -> DataFrame:
    """Count assignments and distinct employees by department, gender and marital status, with all subtotals.

    `rolled_up` is the grouping id: a bitmask of the columns a row aggregates over, with
    4 for department, 2 for gender and 1 for marital status.
    """
    return (
        dim_employee.withColumns(
            {
                col_name: normalize_code(col_name)
                for col_name in ("gender", "marital_status")
            }
        )
        .cube("department_id", "gender", "marital_status")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count("*").alias("assignments"),
            count_distinct("employee_id").alias("employees"),
        )
        .select(
            "rolled_up",
            "department_id",
            "gender",
            "marital_status",
            "assignments",
            "employees",
        )
    )


def age_tenure_bands(
    extracts: Extracts, versions: DataFrame, as_of_date: date = REPORTING_DATE
) -> DataFrame:
    """Count each department group's employees on `as_of_date` by 10-year age band and 5-year tenure band."""

    def to_band(date_col: str, band_width: int) -> Column:
        years = completed_years(date_col, as_of_date)
        return years - years % band_width

    band_counts = (
        versions.where(_is_valid_on(as_of_date))
        .join(employees(extracts), "employee_id")
        .join(extracts["department"], "department_id")
        .groupBy(
            "group_name",
            to_band("birth_date", AGE_BAND_YEARS).alias("age_band"),
            to_band("hire_date", TENURE_BAND_YEARS).alias("tenure_band"),
        )
        .agg(count("*").alias("employees"))
    )
    return band_counts.withColumn(
        "share",
        col("employees") / F.sum("employees").over(Window.partitionBy("group_name")),
    )


def current_headcount(
    extracts: Extracts, versions: DataFrame, as_of_date: date = REPORTING_DATE
) -> DataFrame:
    """Count all-time and current employees by department and job title. The current count is additive."""
    return (
        versions.join(employees(extracts), "employee_id")
        .groupBy("department_id", normalize_text("job_title").alias("title_key"))
        .agg(
            count_distinct("employee_id").alias("ever_employees"),
            count_if(_is_valid_on(as_of_date)).alias("current_employees"),
        )
    )


def monthly_headcount(
    extracts: Extracts, versions: DataFrame, date_range: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute month-end headcount, joiners and leavers by department and month."""
    first_month, last_month = (lit(day.replace(day=1)) for day in date_range)
    deltas = array(
        struct(trunc("start", "month").alias("month"), lit(1).alias("change")),
        struct(trunc("stop", "month").alias("month"), lit(-1).alias("change")),
    )
    movements = (
        versions_to_intervals(versions)
        .select("department_id", inline(deltas))
        .where(col("month") <= last_month)
    )
    month_spine = (
        extracts["department"]
        .select(
            "department_id",
            explode(
                sequence(lit(0), calendar_months_between(first_month, last_month))
            ).alias("offset"),
        )
        .select(
            "department_id",
            add_months(first_month, "offset").alias("month"),
            lit(0).alias("change"),
        )
    )
    # Movements before the first month count toward its opening headcount, but not its joiners or leavers.
    in_range = col("month") >= first_month
    monthly_changes = (
        movements.unionByName(month_spine)
        .groupBy("department_id", greatest("month", first_month).alias("month_start"))
        .agg(
            F.sum("change").alias("net_change"),
            count_if(in_range & (col("change") > 0)).alias("joiners"),
            count_if(in_range & (col("change") < 0)).alias("leavers"),
        )
    )
    headcount = F.sum("net_change").over(
        Window.partitionBy("department_id").orderBy("month_start")
    )
    return monthly_changes.select(
        "department_id",
        "month_start",
        headcount.alias("headcount"),
        "joiners",
        "leavers",
    )


def transfers(extracts: Extracts, versions: DataFrame) -> DataFrame:
    """Count transfers by year and from/to department group, with the mean days spent in the previous department."""
    assignment = struct(
        "department_id",
        "group_name",
        (datediff("valid_to", "valid_from") + 1).alias("days"),
    )
    return (
        versions.join(extracts["department"], "department_id")
        .withColumn(
            "before",
            lag(assignment).over(
                Window.partitionBy("employee_id").orderBy("version_no")
            ),
        )
        .where(col("before.department_id") != col("department_id"))
        .groupBy(
            year("valid_from").alias("transfer_year"),
            col("before.group_name").alias("from_group"),
            col("group_name").alias("to_group"),
        )
        .agg(
            count("*").alias("transfers"),
            count_distinct("employee_id").alias("employees"),
            avg("before.days").alias("mean_days_before"),
        )
    )


def hire_cohort_retention(
    extracts: Extracts, versions: DataFrame, last_year: int = REPORTING_DATE.year
) -> DataFrame:
    """Compute year-end retention by hire-year cohort. An employee is retained if assigned to a department."""
    hires = employees(extracts).select(
        "employee_id", year("hire_date").alias("hire_year")
    )
    hires = hires.where(col("hire_year") <= last_year)
    cohorts = (
        hires.groupBy("hire_year")
        .agg(count("*").alias("hired"))
        .withColumn("report_year", explode(sequence("hire_year", lit(last_year))))
    )
    retained_counts = (
        versions_to_intervals(versions)
        .join(hires, "employee_id")
        .groupBy(
            "hire_year",
            greatest("hire_year", year("start")).alias("first_year_end"),
            least(lit(last_year), year("stop") - 1).alias("last_year_end"),
        )
        .count()
        .where(col("first_year_end") <= col("last_year_end"))
        .withColumn("report_year", explode(sequence("first_year_end", "last_year_end")))
        .groupBy("hire_year", "report_year")
        .agg(F.sum("count").alias("retained"))
    )
    return (
        cohorts.join(retained_counts, ["hire_year", "report_year"], "left")
        .fillna({"retained": 0})
        .withColumn("retention", col("retained") / col("hired"))
    )


def _is_valid_on(as_of_date: date) -> Column:
    return (col("valid_from") <= lit(as_of_date)) & (
        isnull("valid_to") | (col("valid_to") >= lit(as_of_date))
    )


def run_employee_department_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save department history as effective-dated versions for point-in-time lookups."""
    return save(
        department_versions(Extracts(spark, source_dir)),
        generate_scratch_path(spark),
        VERSIONS_TABLE,
    )


def run_employee_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count employees by department, gender and marital status, with all subtotals."""
    return demographics(preview_table(Extracts(spark, source_dir), DIM_EMPLOYEE))


def run_age_tenure_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the age and tenure distribution of each department group as of the reporting date."""
    extracts = Extracts(spark, source_dir)
    return age_tenure_bands(extracts, department_versions(extracts))


def run_current_man_power(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report headcount by department and job title without double counting employees."""
    extracts = Extracts(spark, source_dir)
    return current_headcount(extracts, department_versions(extracts))


def run_monthly_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report headcount, joiners and leavers per department for every month of the calendar."""
    extracts = Extracts(spark, source_dir)
    return monthly_headcount(extracts, department_versions(extracts))


def run_department_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report yearly employee transfers within and between department groups."""
    extracts = Extracts(spark, source_dir)
    return transfers(extracts, department_versions(extracts))


def run_hire_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the share of each hire-year cohort still employed at each subsequent year end."""
    extracts = Extracts(spark, source_dir)
    return hire_cohort_retention(extracts, department_versions(extracts))
