"""Build the candidate rows for each fact table from the stored dimensions that its foreign keys reference."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import TimestampNTZType

from tallyhouse.functions.text import normalize_text
from tallyhouse.operators.codebook import DictionaryEncoder
from tallyhouse.operators.constraints import (
    filter_valid_rows,
    deduplicate_with_counts,
    flag_duplicate_keys,
    validate_constraints,
)
from tallyhouse.operators.joins import (
    MATCHES_PER_BLOCK,
    fan_out_join,
    skewed_join,
    split_join,
)
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.plans import dimensions
from tallyhouse.plans.schema import DIM_CUSTOMER, PRODUCT_DETAIL_COLUMNS
from tallyhouse.sizing import hint_shuffle_if_large
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.spec import COPIES_COLUMN


def fact_man_power(
    dim_manager: DataFrame,
    dim_employee: DataFrame,
    dim_department: DataFrame,
    dim_job_role: DataFrame,
) -> DataFrame:
    """Return one row per department, manager and job role, with the headcount for the job title.

    The headcount is company-wide and repeats for every manager and department, so it must not be summed.
    """
    title_key = normalize_text("job_title")
    headcounts_df = dim_employee.groupBy(title_key.alias("title_key")).agg(
        count("*").alias("number_of_employees")
    )
    # Without size statistics showing how few titles there are, the planner shuffles all roles to the task holding them.
    roles_df = skewed_join(
        dim_job_role.withColumn("title_key", title_key),
        materialize(headcounts_df),
        "title_key",
    ).select("department_id", "job_role_id", "job_title", "number_of_employees")
    managers_df = _get_department_managers(dim_manager, dim_department)
    joined_df = fan_out_join(
        managers_df,
        roles_df,
        "department_id",
        left_id="manager_id",
        right_id="job_role_id",
    )
    return add_row_numbers(
        joined_df, "fact_man_power_id", ["department_id", "manager_id", "job_role_id"]
    )


def fact_employee_performance(
    dim_sales: DataFrame, dim_employee: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return each quota in the calendar range, once per department that its salesperson has worked in."""
    salespeople_df = dim_employee.select(
        col("employee_id").alias("sales_person_id"),
        "department_id",
        col("first_name").alias("name"),
        "hire_date",
    )
    quotas_df = _filter_quotas_to_calendar(dim_sales, dim_date)
    joined_df = split_join(
        quotas_df, salespeople_df, "sales_person_id", match_id="department_id"
    )
    return add_row_numbers(
        joined_df,
        "fact_personel_sales_id",
        ["sales_person_id", "department_id", "quota_date"],
    )


def fact_manager_sales(
    dim_manager: DataFrame, dim_sales: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return managers' quotas in the calendar range, with their own sales totals rather than their team's."""
    quotas_df = _filter_quotas_to_calendar(dim_sales, dim_date).withColumnsRenamed(
        {"sales_person_id": "manager_id", "current_total_sales": "total_sales"}
    )
    managers_df = dim_manager.withColumnsRenamed(
        {"manager_job_title": "job_title", "manager_hire_date": "hire_date"}
    )
    return split_join(quotas_df, managers_df, "manager_id", match_id="department_id")


def fact_employee_training(
    dim_employee: DataFrame,
    dim_manager: DataFrame,
    dim_department: DataFrame,
    dim_training: DataFrame,
) -> DataFrame:
    """Return each employee's course, once per department of the employee and manager of that department.

    Courses are matched on `training_id == employee_id`, regardless of the course's department.
    """
    courses_df = dim_training.drop("department_id").withColumn(
        "employee_id", col("training_id")
    )
    enrolments_df = dim_employee.select("employee_id", "department_id").join(
        courses_df, "employee_id"
    )
    managers_df = _get_department_managers(dim_manager, dim_department)
    return fan_out_join(
        enrolments_df,
        managers_df,
        "department_id",
        left_id="employee_id",
        right_id="manager_id",
    )


def fact_internet_sales(
    dim_customer: DataFrame,
    dim_product_sales: DataFrame,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Return each online order line, once per customer address.

    `total_due` is the order total and repeats for every product and address, so it must not be summed.
    Pass the materialized catalog that all of `dim_product_sales` was loaded from as `shared` to
    avoid scanning the order lines just to find their distinct products.
    """
    orders_df = hint_shuffle_if_large(dim_customer).select(
        "sales_order_id", "customer_id", "address_id", "total_due"
    )
    lines_df = dim_product_sales.where(col("online_order_flag") == 1)
    product_encoder = DictionaryEncoder(
        lines_df,
        [
            name
            for name in ("product_id", *PRODUCT_DETAIL_COLUMNS)
            if name in lines_df.columns
        ],
        shared,
    )
    return product_encoder.decode(
        split_join(
            product_encoder.encode(lines_df),
            orders_df,
            "sales_order_id",
            match_id="address_id",
        )
    )


def build_online_orders_with_address(extracts: Extracts) -> DataFrame:
    """Return valid dim_customer rows for online orders, with the columns the internet sales fact needs and `order_date`."""
    online_extracts = extracts.replacing(
        sales_order_header=extracts["sales_order_header"].where("online_order_flag")
    )
    candidates_df = dimensions.dim_customer(online_extracts, repeats=False)
    valid_df = filter_valid_rows(
        validate_constraints(
            candidates_df, DIM_CUSTOMER.adding(order_date=TimestampNTZType())
        )
    )
    return valid_df.select(
        "sales_order_id", "customer_id", "address_id", "total_due", "order_date"
    )


def build_internet_sales_from_extracts(
    extracts: Extracts, orders: DataFrame | None = None
) -> DataFrame:
    """Build candidates that yield the same valid rows as `fact_internet_sales`, without loading its dimensions.

    The result also includes lines that dim_product_sales would have rejected. The fact rejects those
    too, since duplicate lines violate its primary key and its string columns are narrower. The
    materialized result of `build_online_orders_with_address` can be passed as `orders`.
    """
    lines_df = deduplicate_with_counts(
        extracts["sales_order_detail"], "sales_order_id", "product_id"
    )
    address_counts_df = (
        extracts["business_entity_address"].groupBy("business_entity_id").count()
    )
    # A split join reads the orders twice, so check the small address table to see whether it is needed.
    if (
        orders is None
        and address_counts_df.where(col("count") > MATCHES_PER_BLOCK).isEmpty()
    ):
        lines_with_address_df = lines_df.join(
            build_online_orders_with_address(extracts), "sales_order_id"
        )
    else:
        orders = (
            materialize(build_online_orders_with_address(extracts))
            if orders is None
            else orders
        )
        lines_with_address_df = split_join(
            lines_df, orders, "sales_order_id", match_id="address_id"
        )
    joined_df = skewed_join(
        lines_with_address_df, dimensions.build_product_catalog(extracts), "product_id"
    )
    return flag_duplicate_keys(joined_df, col(COPIES_COLUMN) * col("category_names"))


def _get_department_managers(
    dim_manager: DataFrame, dim_department: DataFrame
) -> DataFrame:
    managers_df = dim_manager.join(dim_department, "department_id")
    return managers_df.select(
        "department_id", "department_name", "manager_id", "manager_name"
    )


def _filter_quotas_to_calendar(dim_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    dates_df = dim_date.select(col("full_date_alternate_key").alias("quota_date"))
    return dim_sales.join(dates_df, "quota_date", "left_semi")
