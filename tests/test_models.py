"""Tests for model quality on held-out data, data leakage, model persistence and insufficient training data."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tallyhouse.analytics.sellers import sellers
from tallyhouse.models import attrition, forecast, segments
from tallyhouse.sources.extracts import Extracts
from tests.comparison import assert_rows
from tests.samples import generate_dirty_company, write_extracts


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        scores.rank(na_option="top")[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def test_attrition_model_beats_sick_leave_baseline_and_can_be_reloaded(
    spark, data_dir, target
):
    source_dir = str(data_dir / "sf0.1")
    employee_df = Extracts(spark, source_dir)["employee"]
    scored_df = attrition.run_predict_attrition(spark, source_dir, model_dir=target)
    holdout_pdf = scored_df.where("held_out AND has_left IS NOT NULL").toPandas()
    holdout_pdf = holdout_pdf.merge(
        employee_df.toPandas(), left_on="employee_id", right_on="business_entity_id"
    )
    baseline_auc = area_under_curve(holdout_pdf.has_left, holdout_pdf.sick_leave_hours)
    assert (
        area_under_curve(holdout_pdf.has_left, holdout_pdf.leave_probability)
        >= baseline_auc + 0.03
    )
    assert_rows(
        attrition.score(
            PipelineModel.load(target), attrition.label_employees(employee_df)
        ),
        scored_df.collect(),
    )


def test_held_out_labels_do_not_leak_into_attrition_model(spark, messy_dir):
    labelled_df = attrition.label_employees(Extracts(spark, messy_dir)["employee"])
    flipped_df = labelled_df.withColumn("has_left", col("has_left") != col("held_out"))
    scored_rows = attrition.score(attrition.train(labelled_df), labelled_df).collect()
    assert all(0 <= row.leave_probability <= 1 for row in scored_rows)
    assert_rows(attrition.score(attrition.train(flipped_df), labelled_df), scored_rows)


def test_leave_probability_defaults_to_half_without_labels(spark, small_dir):
    assert_rows(
        attrition.run_predict_attrition(spark, small_dir).select("leave_probability"),
        [(0.5,)] * 7,
    )


def test_forecast_model_beats_previous_quarter_baseline_and_can_be_reloaded(
    spark, data_dir, target
):
    extracts = Extracts(spark, str(data_dir / "sf0.1"))
    result_df = forecast.run_forecast_seller_sales(
        spark, extracts.source_dir, model_dir=target
    )
    result_pdf = result_df.toPandas().astype(float)
    mae = result_pdf.sub(result_pdf.actual_sales, axis="index").abs().mean()
    assert mae.forecast < 0.8 * mae.previous_sales
    history_df = forecast.quarterly_history(extracts)
    reloaded_df = forecast.forecast(
        PipelineModel.load(target),
        history_df,
        sellers(extracts),
        forecast.FORECAST_QUARTER,
    )
    assert_rows(reloaded_df, result_df.collect())


def test_future_data_does_not_leak_into_forecast(spark, messy_dir, tmp_path):
    tables = generate_dirty_company(seed=1)
    start = datetime(2014, 10, 1)
    end = datetime(2015, 1, 1)
    orders = tables["sales_order_header"]
    past_tables = tables | {
        "sales_order_header": [row for row in orders if row[5] < start],
        "sales_person_quota_history": [
            row for row in tables["sales_person_quota_history"] if row[1] < start
        ],
        "sales_person": [row[:2] for row in tables["sales_person"]],
    }
    past_only_rows = forecast.run_forecast_seller_sales(
        spark, write_extracts(tmp_path, past_tables)
    ).collect()

    def sum_sales(seller_id, since, before):
        return sum(
            (
                row[4] or 0
                for row in orders
                if row[2] == seller_id and since <= row[5] < before
            ),
            Decimal(0),
        )

    assert len(past_only_rows) == len(tables["sales_person"]) and all(
        0 <= row.forecast < np.inf for row in past_only_rows
    )
    assert_rows(
        forecast.run_forecast_seller_sales(spark, messy_dir),
        [
            (
                key,
                sum_sales(key, datetime(2014, 7, 1), start),
                sum_sales(key, start, end),
                value,
            )
            for key, _, _, value in past_only_rows
        ],
    )


def test_forecast_is_zero_for_sellers_without_history(spark, tmp_path):
    source_dir = write_extracts(tmp_path, {"sales_person": [(1,)]})
    assert_rows(forecast.run_forecast_seller_sales(spark, source_dir), [(1, 0, 0, 0.0)])


def test_segmentation_model_explains_most_variance_and_can_be_reloaded(
    spark, data_dir, target
):
    result_df = segments.run_segment_customers(
        spark, str(data_dir / "sf0.01"), model_dir=target
    )
    result_pdf = result_df.toPandas()
    log_features = np.log1p(
        result_pdf[["idle_days", "orders", "total_due"]].astype(float).clip(lower=0)
    )
    features = (log_features - log_features.mean()) / log_features.std()
    residuals = features - features.groupby(result_pdf.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.35 * (features**2).to_numpy().sum()
    assert list(
        features.total_due.groupby(result_pdf.segment).mean().sort_values().index
    ) == [1, 2, 3, 4, 5]
    assert_rows(
        segments.assign_segments(PipelineModel.load(target), result_df.drop("segment")),
        result_df.collect(),
    )


def test_idle_days_are_relative_to_latest_order_across_all_customers(spark, tmp_path):
    def make_order(order_id, customer_id, day):
        return (
            order_id,
            customer_id,
            None,
            True,
            Decimal(-5),
            datetime(2014, 1, day),
            None,
            None,
            None,
            datetime.min,
        )

    tables = {
        "sales_customer": [(1,), (2,)],
        "sales_order_header": [
            make_order(1, 1, 1),
            make_order(2, 1, 3),
            make_order(3, 777, 10),
        ],
    }
    assert_rows(
        segments.run_segment_customers(spark, write_extracts(tmp_path, tables)),
        [(1, 7, 2, -10, 1)],
    )


@pytest.mark.parametrize(
    "job", [attrition.run_predict_attrition, segments.run_segment_customers]
)
def test_empty_extracts_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_forecast_training_includes_old_history(spark):
    sales = {date(1990, 7, 1): 10**6, date(1990, 10, 1): 3 * 10**6}
    rows = [
        (seller_id, quarter, Decimal(amount), None)
        for seller_id in range(3)
        for quarter, amount in sales.items()
    ]
    history_df = spark.createDataFrame(
        rows, "sales_person_id long, quarter date, sales decimal(38,4), quota double"
    )
    assert sum(forecast.train(history_df).stages[-1].coefficients) == pytest.approx(
        3, rel=1e-3
    )
