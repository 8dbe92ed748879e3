"""Tests for the warehouse build: hand-computed results, rejected rows, constraint violations, reruns and restarts."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id
from tallyhouse.functions.dates import DateRange
from tallyhouse.operators import codebook
from tallyhouse.plans import dimensions, schema
from tallyhouse.plans.facts import fact_internet_sales
from tallyhouse.plans.warehouse import (
    ConstraintViolation,
    create_warehouse,
    preview_table,
)
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.table import read_table
from tests.comparison import assert_rows
from tests.samples import generate_dirty_company, build_small_company, write_extracts

RECORDED_AT = datetime(2013, 1, 1)


@pytest.mark.parametrize(
    ("large_order_lines", "copies"), [(4, [(50,)]), (1000, [(1,)] * 50)]
)
def test_preview_aggregates_duplicate_lines_only_for_large_orders(
    spark, tmp_path, monkeypatch, large_order_lines, copies
):
    monkeypatch.setattr(dimensions, "LARGE_ORDER_LINES", large_order_lines)
    spec = schema.DIM_PRODUCT_SALES
    tables = build_small_company()
    tables["sales_order_header"] += [
        (9002, 101, None, True),
        (None, 101, None, True),
        (9005, 101),
    ]
    edge_case_lines = [(9003, 10, 7), (9001, None, 1), (9005, 10, None)]
    tables["sales_order_detail"] += (
        edge_case_lines + [(9001, 10, 1)] * 49 + [(None, 10, 1)] * 9
    )
    warehouse = create_warehouse(spark, write_extracts(tmp_path, tables), spec)

    assert_rows(
        warehouse.read(spec).select("sales_order_id", "product_id"),
        [(9001, 11), (9004, 11), (9005, 10)],
    )
    assert_rows(preview_table(warehouse.extracts, spec), warehouse.read(spec).collect())
    candidates_df = dimensions.dim_product_sales(warehouse.extracts, fold_all=False)
    assert_rows(
        candidates_df.where("sales_order_id = 9001 AND product_id = 10").select(
            "copies"
        ),
        copies,
    )


def test_shared_steps_preserve_results_with_nulls_and_duplicate_ids(spark, tmp_path):
    tables = generate_dirty_company(seed=1)
    for table_name in ("employee", "person", "department"):
        tables[table_name] += tables[table_name][::3]
    specs = (
        schema.DIM_EMPLOYEE,
        schema.DIM_MANAGER,
        schema.DIM_TRAINING,
        schema.DIM_DEPARTMENT,
        schema.DIM_JOB_ROLE,
    )
    warehouse = create_warehouse(spark, write_extracts(tmp_path, tables), *specs)
    for spec in specs:
        assert_rows(
            warehouse.table(spec).screened(), warehouse.screened(spec).collect()
        )


def test_reload_keeps_product_missing_from_catalog(spark, small_dir, monkeypatch):
    monkeypatch.setattr(codebook, "broadcast_limit", lambda _: 1)
    monkeypatch.setattr(codebook, "_EXPANSION", 0)
    fact_spec = schema.FACT_INTERNET_SALES
    warehouse = create_warehouse(spark, small_dir, fact_spec)
    assert_rows(
        warehouse.read(fact_spec).select("product_id", "product_name"),
        [(10, "Road Bike"), (11, "Helmet")] * 2,
    )

    columns = ["product_id", "sales_order_id", "online_order_flag"]
    warehouse.insert(
        schema.DIM_PRODUCT_SALES, spark.createDataFrame([(99, 9001, 1)]), columns
    )
    warehouse.load(fact_spec)
    assert_rows(
        warehouse.read(fact_spec).select("product_id"), [(10,), (11,), (99,)] * 2
    )


def test_order_with_many_lines_and_addresses_is_spread_across_partitions(spark):
    order_df = spark.range(1000).withColumn("sales_order_id", expr("id div 1000"))
    addresses_df = order_df.selectExpr(
        "sales_order_id", "1 AS customer_id", "id AS address_id", "5 AS total_due"
    )
    lines_df = order_df.selectExpr(
        "sales_order_id", "id AS product_id", "1 AS online_order_flag"
    )
    fact_df = fact_internet_sales(addresses_df, lines_df)
    partition_sizes = [
        size for _, size in fact_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 300_000


def test_preview_returns_all_rows_for_order_with_many_addresses(spark, tmp_path):
    tables = build_small_company() | {
        "business_entity_address": [(101, address_id) for address_id in range(100)]
    }
    fact_df = preview_table(
        Extracts(spark, write_extracts(tmp_path, tables)), schema.FACT_INTERNET_SALES
    )
    assert_rows(
        fact_df.select("address_id", "product_id"),
        [
            (address_id, product_id)
            for address_id in range(100)
            for product_id in (10, 11)
        ],
    )


def test_insert_maps_columns_by_position_and_is_atomic(spark, small_dir):
    fact_spec = schema.FACT_MANAGER_SALES
    warehouse = create_warehouse(spark, small_dir, fact_spec)
    new_date = date(2015, 1, 1)
    existing_date = date(2012, 1, 1)

    def insert_quotas(*quota_dates):
        quotas_df = spark.createDataFrame(
            [(quota_date, 4, 3, "700.005") for quota_date in quota_dates]
        )
        warehouse.insert(
            fact_spec, quotas_df, ["quota_date", "manager_id", "department_id", "quota"]
        )

    with pytest.raises(ConstraintViolation, match="no_parent:dim_date"):
        insert_quotas(new_date)
    warehouse.insert(
        schema.DIM_DATE,
        spark.createDataFrame([("2015-01-01",)]),
        ["full_date_alternate_key"],
    )
    with pytest.raises(ConstraintViolation, match="key_already_stored"):
        insert_quotas(new_date, existing_date)
    insert_quotas(new_date)
    assert warehouse.read(fact_spec).count() == 3
    inserted_df = warehouse.read(fact_spec).where(col("quota_date") == new_date)
    assert_rows(
        inserted_df, [(3, 4, None, None, None, new_date, Decimal("700.01"), None)]
    )
