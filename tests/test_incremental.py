from datetime import date, datetime

import pytest
from tallyhouse.incremental import appends
from tallyhouse.plans.schema import DIM_DATE, DIM_SALES, DIM_TRAINING
from tallyhouse.plans.warehouse import create_warehouse
from tallyhouse.sources.extracts import SCHEMAS, Extracts
from tallyhouse.storage.table import StoredTable
from tests.comparison import assert_rows, get_data_file_mtimes

EARLY = datetime(2012, 6, 1)
LATE = datetime(2014, 6, 1)
CUTOFF = date(2014, 1, 1)


def test_append_is_idempotent_and_rejects_duplicate_keys_and_out_of_order_batches(
    spark, small_dir, target
):
    table = StoredTable(spark, target, appends.BATCHED_PRODUCT_SALES).create()

    def append_batch(batch_no, *order_lines):
        batch_df = spark.createDataFrame(
            [(*line, None, LATE) for line in order_lines], SCHEMAS["sales_order_detail"]
        )
        appends.append_product_sales(
            table, Extracts(spark, small_dir), batch_df, batch_no
        )

    append_batch(1, (9001, 10, 1), (9001, 11, 2), (9001, 11, 3))
    append_batch(2, (9001, 10, 4), (9001, 11, 5))
    mtimes_before = get_data_file_mtimes(target)
    append_batch(2, (9001, 10, 4), (9001, 11, 5))
    with pytest.raises(ValueError, match="expects batch 3"):
        append_batch(4, (9002, 10, 1))

    assert get_data_file_mtimes(target) == mtimes_before
    assert_rows(
        table.read().select("product_id", "order_qty", "batch_no"),
        [(10, 1, 1), (11, 5, 2)],
    )
    expected_rejected = [
        (2, ["repeated_key"]),
        (3, ["repeated_key"]),
        (4, ["key_already_stored"]),
    ]
    assert_rows(table.rejected().select("order_qty", "reasons"), expected_rejected)


def test_extend_training_appends_to_existing_dimension(spark, small_dir):
    warehouse = create_warehouse(spark, small_dir, DIM_TRAINING)
    existing_rows = warehouse.read(DIM_TRAINING).collect()
    table = StoredTable(spark, warehouse.target_dir, appends.BATCHED_TRAINING)
    assignments_df = spark.createDataFrame(
        [(1, 16, CUTOFF, None, LATE)] * 2, SCHEMAS["employee_department_history"]
    )
    for _ in range(2):
        appends.extend_training(table, warehouse.extracts, assignments_df, batch_no=1)
    new_rows = [
        (training_id, f"Training {training_id}", 16, "Executive", "Location 16", 26)
        for training_id in (9, 10)
    ]
    assert_rows(warehouse.read(DIM_TRAINING), existing_rows + new_rows)
    assert table.notes()["last_id"] == 10


def test_extend_calendar_is_idempotent(spark, small_dir):
    warehouse = create_warehouse(spark, small_dir, DIM_DATE)
    table = StoredTable(spark, warehouse.target_dir, appends.EXTENDED_DATE)
    for _ in range(2):
        appends.extend_calendar(table, warehouse.extracts)
    assert_rows(table.read().where("added").groupBy("date_year").count(), [(2015, 365)])
