"""Tests for the physical plan properties that determine whether a job scales to very large tables."""

import re

import pytest

from tallyhouse.catalog import jobs
from tallyhouse.operators.constraints import find_foreign_key_violations
from tallyhouse.plans import facts, schema
from tallyhouse.plans.contacts import find_conflicting_contacts
from tallyhouse.plans.warehouse import create_warehouse, preview_table
from tallyhouse.sizing import estimate_size_bytes
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize
from tests.comparison import get_final_plan

UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|Broadcast|Exchange SinglePartition|EvalPython"
)


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    ):
        yield


@pytest.fixture(scope="module")
def warehouse(spark, small_dir):
    return create_warehouse(spark, small_dir, *schema.DIMENSIONS)


@pytest.mark.parametrize("spec", schema.TABLES, ids=lambda spec: spec.name)
def test_table_load_avoids_unscalable_operators(warehouse, written_plans, spec):
    warehouse.draft(spec)
    assert written_plans and not UNSCALABLE_PLAN_PATTERN.search(
        get_final_plan(warehouse.screened(spec)) + "".join(written_plans)
    )


@pytest.mark.parametrize(
    "name",
    ["monthly_headcount", "quota_miss_streaks", "customer_cohorts", "training_effect"],
)
def test_windowed_analysis_avoids_unscalable_operators(
    spark, messy_dir, written_plans, name
):
    assert not UNSCALABLE_PLAN_PATTERN.search(
        get_final_plan(jobs()[name](spark, messy_dir)) + "".join(written_plans)
    )


def test_strict_load_of_largest_fact_joins_and_writes_once(warehouse, written_plans):
    warehouse.load(schema.FACT_INTERNET_SALES, strict=True)
    load_plan, key_check_plan = written_plans
    assert load_plan.count("Join") == 1 and "product_name" not in key_check_plan


def test_scan_applies_online_filter_pushdown_and_column_pruning(spark, small_dir):
    plan = get_final_plan(
        preview_table(Extracts(spark, small_dir), schema.FACT_INTERNET_SALES)
    )
    assert "EqualTo(online_order_flag,true)" in plan
    assert "order_note" not in plan and "unit_price" not in plan


def test_foreign_key_check_does_not_broadcast_large_parent_keys(
    warehouse, settings, written_plans
):
    min_parent_bytes = min(
        estimate_size_bytes(warehouse.read(parent))
        for parent in schema.FACT_INTERNET_SALES.parents
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": min_parent_bytes - 1,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    }
    with settings(conf):
        warehouse.load(schema.FACT_INTERNET_SALES, strict=True)
    assert "Broadcast" not in written_plans[-1]


def test_find_foreign_key_violations_does_not_broadcast_large_parent_keys(
    warehouse, settings, written_plans
):
    parent_df = warehouse.read(schema.DIM_PRODUCT_SALES)
    key = schema.DIM_PRODUCT_SALES.key
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": estimate_size_bytes(parent_df) - 1}
    ):
        assert materialize(
            find_foreign_key_violations(parent_df, key, parent_df, key)
        ).isEmpty()
    assert "Broadcast" not in written_plans[-1]


def test_small_catalog_join_does_not_shuffle_order_lines(
    warehouse, settings, written_plans
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        warehouse.draft(schema.DIM_PRODUCT_SALES)
    assert "hashpartitioning(product_id" not in written_plans[-1]


def test_find_conflicting_contacts_does_not_broadcast_ids_of_large_customer_table(
    warehouse, settings, written_plans
):
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": estimate_size_bytes(
                warehouse.extracts["sales_customer"]
            )
            - 1
        }
    ):
        materialize(find_conflicting_contacts(warehouse.extracts))
    assert "Broadcast" not in written_plans[-1]


def test_fact_man_power_broadcasts_job_titles_instead_of_roles(
    spark, settings, written_plans
):
    def make_job_title_df(num_rows, *columns):
        return materialize(
            spark.range(num_rows).selectExpr(
                "concat('Title ', id % 5) AS job_title", *columns
            )
        )

    roles_df = make_job_title_df(
        20_000, "id AS job_role_id", "id div 5 AS department_id"
    )
    employees_df = make_job_title_df(200_000, "xxhash64(id) AS employee_id")
    managers_df = spark.range(1).selectExpr(
        "id AS manager_id", "id AS department_id", "'Ann' AS manager_name"
    )
    departments_df = spark.range(1).selectExpr(
        "id AS department_id", "'Sales' AS department_name"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        fact_df = facts.fact_man_power(
            managers_df, employees_df, departments_df, roles_df
        )
    assert set(
        re.findall(r"BroadcastHashJoin \[title_key.*Build(\w+)", "".join(written_plans))
    ) == {"Right"}
    assert [row.number_of_employees for row in fact_df.collect()] == [40_000] * 5
