"""Reporting hierarchy analytics. The source data can contain cycles and references to nonexistent managers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.functions.text import is_manager
from tallyhouse.operators.hierarchy import find_roots, compute_subtree_totals
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize

_NODE_COLUMN_MAPPING = {"business_entity_id": "id", "reports_to_id": "parent"}


def reporting_chain(employee: DataFrame) -> DataFrame:
    """Return each employee's top-level ancestor and depth in the reporting hierarchy.

    `status` is 'rooted' if that ancestor has no manager, 'broken' if their manager is unknown, and
    'cycle' if the chain never terminates.
    """
    status = (
        when(isnull("top"), "cycle")
        .when(isnull("top_parent"), "rooted")
        .otherwise("broken")
    )
    return find_roots(employee.withColumnsRenamed(_NODE_COLUMN_MAPPING)).select(
        col("id").alias("employee_id"),
        status.alias("status"),
        col("top").alias("top_id"),
        col("depth").cast("int"),
    )


def org_sales_rollup(employee: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each manager's own sales, plus the headcount and sales of their direct and indirect reports."""
    sales = orders.groupBy(col("sales_person_id").alias("id")).agg(
        F.sum("total_due").alias("sales")
    )
    nodes = materialize(
        employee.withColumnsRenamed(_NODE_COLUMN_MAPPING)
        .join(sales, "id", "left")
        .select(
            "id",
            "parent",
            is_manager("job_title").alias("manages"),
            lit(1).cast("long").alias("people"),
            coalesce_zero("sales").alias("sales"),
        )
    )
    direct_report_counts = (
        nodes.where(col("parent") != col("id"))
        .groupBy(col("parent").alias("id"))
        .count()
    )
    return (
        nodes.where("manages")
        .select("id", col("sales").alias("own_sales"))
        .join(compute_subtree_totals(nodes, ["people", "sales"]), "id")
        .join(direct_report_counts, "id", "left")
        .select(
            col("id").alias("manager_id"),
            coalesce("count", lit(0)).alias("direct_reports"),
            (col("people") - 1).alias("subordinates"),
            "own_sales",
            coalesce_zero(col("sales") - col("own_sales")).alias("team_sales"),
        )
    )


def run_reporting_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each employee's reporting chain and flag broken links and cycles."""
    return reporting_chain(Extracts(spark, source_dir)["employee"])


def run_org_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up headcount and sales to each manager from their direct and indirect reports."""
    extracts = Extracts(spark, source_dir)
    return org_sales_rollup(extracts["employee"], extracts["sales_order_header"])
