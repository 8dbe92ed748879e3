"""Build the candidate rows for each dimension table from the source extracts.

Nothing is rounded, trimmed or dropped as a duplicate here: `operators.constraints.validate_constraints`
casts rows to their declared types and determines which are valid. Some keys are checked before the
joins that add columns, which assumes that the joined extracts have unique IDs.

When several loads have a first step in common, its materialized result can be passed as `shared`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    dayofweek,
    inline,
    isnull,
    lit,
    month,
    quarter,
    year,
)

from tallyhouse.functions.dates import DateRange, day_name, day_of, week_of_year
from tallyhouse.functions.text import (
    full_name,
    is_buyer,
    is_manager,
    numbered_label,
    normalize_text,
)
from tallyhouse.operators.constraints import (
    KEY_VIOLATIONS,
    conform_to_schema,
    deduplicate_with_counts,
    flag_duplicate_keys,
)
from tallyhouse.operators.joins import repeat_rows, salted_join, skewed_join
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.plans.contacts import EMAIL, PHONE, build_person_contacts
from tallyhouse.plans.schema import DIM_EMPLOYEE
from tallyhouse.sizing import hint_shuffle_if_large
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.spec import COPIES_COLUMN

# Course labels and duration. The duration is the base plus the last digit of the department ID.
TRAINING_LABEL = "Training"
LOCATION_LABEL = "Location"
BASE_DURATION = 20
# Orders with more lines than this always have duplicate lines collapsed before being shuffled to a single task.
LARGE_ORDER_LINES = 10_000


def assignments(extracts: Extracts) -> DataFrame:
    """Inner join all department assignments, past and current, to their employee and department records."""
    history_df = skewed_join(
        extracts["employee_department_history"],
        extracts["employee"],
        "business_entity_id",
    )
    return history_df.join(extracts["department"], "department_id").withColumnRenamed(
        "business_entity_id", "employee_id"
    )


def _join_assignments_to_persons(
    extracts: Extracts, employee_filter: Column
) -> DataFrame:
    """Join matching employees' assignments to their person records, flagging repeat assignments to a department."""
    employees_df = (
        extracts["employee"]
        .where(employee_filter)
        .join(extracts["person"], "business_entity_id")
    )
    history_df = deduplicate_with_counts(
        extracts["employee_department_history"], "business_entity_id", "department_id"
    )
    assignments_df = assignments(
        extracts.replacing(
            employee=employees_df, employee_department_history=history_df
        )
    )
    return flag_duplicate_keys(assignments_df, col(COPIES_COLUMN))


def build_assignments_base(extracts: Extracts) -> DataFrame:
    """Build the shared input for the training, department and job role dimensions."""
    return assignments(extracts).select(
        "employee_id", "job_title", "department_id", "department_name"
    )


def build_staff_base(extracts: Extracts) -> DataFrame:
    """Build the shared input for the employee and manager dimensions. No manager is a buyer, so all are included."""
    return conform_to_schema(dim_employee(extracts), DIM_EMPLOYEE)


def dim_employee(extracts: Extracts, shared: DataFrame | None = None) -> DataFrame:
    """Return employees with a job title other than buyer, once per department assignment."""
    return (
        _join_assignments_to_persons(extracts, ~is_buyer("job_title"))
        if shared is None
        else shared
    )


def dim_manager(extracts: Extracts, shared: DataFrame | None = None) -> DataFrame:
    """Return employees whose job title contains 'manager', once per department assignment."""
    column_mapping = {
        "employee_id": "manager_id",
        "job_title": "manager_job_title",
        "hire_date": "manager_hire_date",
    }
    manager_filter = is_manager("job_title")
    managers_df = (
        _join_assignments_to_persons(extracts, manager_filter)
        if shared is None
        else shared.where(manager_filter)
    )
    return managers_df.withColumnsRenamed(column_mapping).withColumn(
        "manager_name", full_name("first_name", "last_name")
    )


def dim_training(
    extracts: Extracts, first_id: int = 1, shared: DataFrame | None = None
) -> DataFrame:
    """Generate one course per assignment, with IDs ordered by employee and department.

    The sources have no course data, so category, location and duration are derived from the department.
    """
    assignments_df = assignments(extracts) if shared is None else shared
    # Duplicate assignments would all land in one range partition. Count and re-expand them to get unique sort keys.
    counts_df = deduplicate_with_counts(
        assignments_df, "employee_id", "department_id", "department_name"
    )
    expanded_df = repeat_rows(counts_df, times=COPIES_COLUMN, index="stay_no")
    return add_row_numbers(
        expanded_df,
        "training_id",
        ["employee_id", "department_id", "stay_no"],
        first_id,
    ).select(
        "training_id",
        numbered_label(TRAINING_LABEL, "training_id").alias("training_name"),
        "department_id",
        col("department_name").alias("training_category"),
        numbered_label(LOCATION_LABEL, "department_id").alias("training_location"),
        (BASE_DURATION + col("department_id") % 10).alias("training_duration"),
    )


def dim_department(extracts: Extracts, shared: DataFrame | None = None) -> DataFrame:
    """Return each department that has ever had employees, with its assignment count."""
    assignments_df = assignments(extracts) if shared is None else shared
    by_department = assignments_df.groupBy("department_id", "department_name")
    return by_department.agg(count("*").alias("number_of_employees"))


def dim_job_role(extracts: Extracts, shared: DataFrame | None = None) -> DataFrame:
    """Count assignments per normalized job title and department, keeping the spelling that sorts first."""
    assignments_df = assignments(extracts) if shared is None else shared
    by_role = assignments_df.groupBy(
        normalize_text("job_title").alias("title_key"), "department_id"
    )
    roles_df = by_role.agg(
        F.min("job_title").alias("job_title"), count("*").alias("employee_count")
    )
    return add_row_numbers(roles_df, "job_role_id", ["title_key", "department_id"])


def dim_sales(extracts: Extracts) -> DataFrame:
    """Return each quota with its salesperson's metrics. A salesperson with no quota gets one row with a null date.

    Orders are aggregated before the join to quotas to avoid fan-out.
    """
    totals_df = (
        extracts["sales_order_header"]
        .groupBy(col("sales_person_id").alias("business_entity_id"))
        .agg(F.sum("total_due").alias("current_total_sales"))
    )
    salespeople_df = extracts["sales_person"].join(
        totals_df, "business_entity_id", "left"
    )
    quotas_df = extracts["sales_person_quota_history"].select(
        "business_entity_id",
        col("sales_quota").alias("quota"),
        day_of("quota_date").alias("quota_date"),
    )
    # A skewed key on the nullable side of an outer join can't be split, so use a union and an inner join.
    salesperson_ids_df = extracts["sales_person"].select("business_entity_id")
    no_quota_df = salesperson_ids_df.join(
        quotas_df.select("business_entity_id").distinct(),
        "business_entity_id",
        "left_anti",
    )
    joined_df = skewed_join(
        quotas_df.unionByName(no_quota_df, allowMissingColumns=True),
        salespeople_df,
        "business_entity_id",
    )
    return joined_df.withColumnRenamed("business_entity_id", "sales_person_id")


def dim_date(spark: SparkSession, calendar: DateRange) -> DataFrame:
    """Generate one row per day. Despite its name, `week_of_month` is the week of the year."""
    day = date_add(lit(calendar.first), col("id").cast("int"))
    return spark.range(0, calendar.days, numPartitions=1).select(
        day.alias("full_date_alternate_key"),
        year(day).alias("date_year"),
        month(day).alias("date_month"),
        quarter(day).alias("date_quarter"),
        dayofweek(day).alias("day_of_week"),
        week_of_year(day).alias("week_of_month"),
        day_name(day).alias("day_name"),
    )


def build_product_catalog(extracts: Extracts) -> DataFrame:
    """Return products that have a matching subcategory, with their category hierarchy.

    When the sources are flat tables, a product has one row for each of its `category_names`.
    """
    hierarchy_df = extracts["product_subcategory"].withColumnsRenamed(
        {"subcategory_name": "product_subcategory", "category_name": "product_category"}
    )
    if "category_names" not in hierarchy_df.columns:
        hierarchy_df = hierarchy_df.withColumn("category_names", lit(1))
    return extracts["product"].join(hierarchy_df, "product_subcategory_id")


def _collapse_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Add `copies` to the order lines. Deduplication needs a shuffle, so it only applies to very large orders."""
    large_orders_df = materialize(
        deduplicate_with_counts(lines, "sales_order_id").where(
            col(COPIES_COLUMN) > LARGE_ORDER_LINES
        )
    )
    all_lines_df = lines.withColumn(COPIES_COLUMN, lit(1).cast("long"))
    if large_orders_df.isEmpty():
        return all_lines_df
    deduplicated_df = deduplicate_with_counts(
        lines.join(large_orders_df, "sales_order_id", "left_semi"), *lines.columns
    )
    return all_lines_df.join(
        large_orders_df, "sales_order_id", "left_anti"
    ).unionByName(deduplicated_df)


def dim_product_sales(
    extracts: Extracts, shared: DataFrame | None = None, fold_all: bool = True
) -> DataFrame:
    """Return order lines that match an order and a catalog product, with the online order flag as 0 or 1.

    Duplicate lines are rejected, and `fold_all` collapses them into one row for the rejects table. Callers
    that discard rejected rows can disable it, so that the lines are shuffled only once, by order.
    """
    orders_df = extracts["sales_order_header"]
    lines_df = extracts["sales_order_detail"].select(
        "sales_order_id", "product_id", "order_qty"
    )
    if fold_all:
        lines_df = deduplicate_with_counts(lines_df, *lines_df.columns)
    else:
        orders_df = hint_shuffle_if_large(orders_df, "shuffle_hash")
        lines_df = _collapse_duplicate_lines(lines_df)
    channels_df = orders_df.select(
        "sales_order_id", col("online_order_flag").cast("int")
    )
    # After deduplication, a key has one row per distinct quantity. The window reuses the join's shuffle by order.
    lines_per_key = F.sum(COPIES_COLUMN).over(
        Window.partitionBy("sales_order_id", "product_id")
    )
    counted_lines_df = lines_df.join(channels_df, "sales_order_id").withColumn(
        "lines_per_key", lines_per_key
    )
    # Without accurate size statistics for the catalog, the planner may shuffle all lines again, by product.
    catalog_df = (
        materialize(build_product_catalog(extracts)) if shared is None else shared
    )
    joined_df = skewed_join(counted_lines_df, catalog_df, "product_id")
    return flag_duplicate_keys(joined_df, col("lines_per_key") * col("category_names"))


def dim_customer(extracts: Extracts, repeats: bool = True) -> DataFrame:
    """Return each order once per customer address, email and phone. The salesperson is not populated.

    Duplicate addresses and a customer's emails and phones stay collapsed into counts, as each would otherwise
    fan out across all orders. These duplicate-key rows are always rejected, and `repeats=False` omits them.
    """
    persons_df = build_person_contacts(extracts).select(
        col("business_entity_id").alias("customer_id"),
        full_name("first_name", "last_name").alias("customer_name"),
        inline(EMAIL.summary).alias(EMAIL.column, "email_copies"),
        inline(PHONE.summary).alias(PHONE.column, "phone_copies"),
    )
    customer_id = col("business_entity_id").alias("customer_id")
    addresses_df = deduplicate_with_counts(
        extracts["business_entity_address"], customer_id, "address_id"
    )
    contacts_df = skewed_join(
        addresses_df,
        extracts["sales_customer"].join(persons_df, "customer_id"),
        "customer_id",
    )
    combination_count = col(COPIES_COLUMN) * col("email_copies") * col("phone_copies")
    contacts_df = flag_duplicate_keys(
        contacts_df.withColumn(COPIES_COLUMN, combination_count), col(COPIES_COLUMN)
    )
    if not repeats:
        contacts_df = contacts_df.where(isnull(KEY_VIOLATIONS))
    orders_df = extracts["sales_order_header"].drop("sales_person_id")
    return salted_join(orders_df, contacts_df, "customer_id", row_id="sales_order_id")
