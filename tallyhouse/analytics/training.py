"""Training coverage by department, and employees with no recorded training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tallyhouse.operators.joins import flag_matches
from tallyhouse.plans.schema import (
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    DIM_MANAGER,
    DIM_TRAINING,
    FACT_EMPLOYEE_TRAINING,
)
from tallyhouse.plans.warehouse import Warehouse, create_warehouse


def enrolments(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the training fact, which repeats per manager, to one row per employee and department."""
    fact = warehouse.read(FACT_EMPLOYEE_TRAINING)
    return fact.select(
        "department_id", "employee_id", "training_id", "training_duration"
    ).distinct()


def training_by_department(warehouse: Warehouse) -> DataFrame:
    """Return enrolment count, total duration, cross-department enrolments and manager count per department."""
    host_departments = warehouse.read(DIM_TRAINING).select(
        "training_id", col("department_id").alias("host_id")
    )
    manager_counts = (
        warehouse.read(FACT_EMPLOYEE_TRAINING)
        .groupBy("department_id")
        .agg(count_distinct("manager_id").alias("managers"))
    )
    return (
        enrolments(warehouse)
        .join(host_departments, "training_id")
        .groupBy("department_id")
        .agg(
            count("*").alias("enrolments"),
            F.sum("training_duration").alias("total_duration"),
            count_if(col("host_id") != col("department_id")).alias("outside_courses"),
        )
        .join(manager_counts, "department_id")
    )


def training_gaps(warehouse: Warehouse) -> DataFrame:
    """Return employee dimension rows with no match in the training fact, labelled with the first applicable reason."""
    courses = warehouse.read(DIM_TRAINING).select(
        col("training_id").alias("employee_id")
    )
    reason = (
        when(~col("has_course"), "no_course")
        .when(~col("has_department"), "no_department")
        .when(~col("has_manager"), "no_manager")
        .otherwise("rejected")
    )
    return (
        warehouse.read(DIM_EMPLOYEE)
        .join(enrolments(warehouse), ["employee_id", "department_id"], "left_anti")
        .transform(flag_matches, courses, ["employee_id"], "has_course")
        .transform(
            flag_matches,
            warehouse.read(DIM_DEPARTMENT),
            ["department_id"],
            "has_department",
        )
        .transform(
            flag_matches, warehouse.read(DIM_MANAGER), ["department_id"], "has_manager"
        )
        .select("employee_id", "department_id", "job_title", reason.alias("reason"))
    )


def run_training_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise training by department without double-counting enrolments across managers."""
    return training_by_department(
        create_warehouse(spark, source_dir, FACT_EMPLOYEE_TRAINING)
    )


def run_training_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List employees with no training recorded in the warehouse for a department, along with the reason."""
    return training_gaps(create_warehouse(spark, source_dir, FACT_EMPLOYEE_TRAINING))
