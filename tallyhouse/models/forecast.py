"""Forecast each seller's next-quarter sales with a linear regression on their recent sales and quotas.

The model is trained on the same quarter of every prior year, so its coefficients capture seasonality.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    month,
    pmod,
    when,
)

from tallyhouse.analytics.sellers import sellers
from tallyhouse.functions.dates import calendar_months_between, quarter_start_date
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize, generate_scratch_path

FORECAST_QUARTER = date(2014, 10, 1)
# Lookback windows, in quarters before the target, for the `usual_sales` and `usual_quota` averages.
SALES_QUARTERS = 8
QUOTA_QUARTERS = 4

_FEATURES = ["last_sales", "usual_sales", "usual_quota"]
# Errors grow with sales volume, so examples are weighted by its inverse. Volumes below this are noise.
_MIN_SCALE = 100.0


def quarterly_history(extracts: Extracts) -> DataFrame:
    """Return total `sales` and mean positive `quota` per known seller and quarter with an order or a quota."""
    orders = extracts["sales_order_header"].select(
        "sales_person_id",
        quarter_start_date("order_date").alias("quarter"),
        "total_due",
    )
    quotas = extracts["sales_person_quota_history"].select(
        col("business_entity_id").alias("sales_person_id"),
        quarter_start_date("quota_date").alias("quarter"),
        when(col("sales_quota") > 0, col("sales_quota")).alias("quota"),
    )
    return (
        orders.unionByName(quotas, allowMissingColumns=True)
        .groupBy("sales_person_id", "quarter")
        .agg(total("total_due").alias("sales"), avg("quota").alias("quota"))
        .join(sellers(extracts), "sales_person_id", "left_semi")
    )


def build_examples(history: DataFrame, season: date) -> DataFrame:
    """Build lagged features and the `actual_sales` label per seller and `target` (`season`'s quarter in each year)."""
    months_to_season = pmod(season.month - month("quarter"), 12)
    targets = [
        add_months("quarter", months_to_season + 12 * years)
        for years in range(SALES_QUARTERS // 4 + 1)
    ]
    lag = calendar_months_between("quarter", "target") / 3
    sales = col("sales")
    # A seller with neither an order nor a quota in the previous quarter has probably left.
    is_active = F.max(lag == 1).cast("double")
    previous_sales = total(when(lag == 1, sales))
    avg_sales = total(when(lag >= 1, sales)).cast("double") / greatest(
        F.max(lag), lit(1)
    )
    avg_quota = coalesce(
        avg(when(lag.between(1, QUOTA_QUARTERS), col("quota"))).cast("double"),
        avg_sales,
    )
    return (
        history.withColumn("target", explode(array(*targets)))
        .where(lag.between(0, SALES_QUARTERS))
        .groupBy("sales_person_id", "target")
        .agg(
            total(when(lag == 0, sales)).alias("actual_sales"),
            previous_sales.alias("previous_sales"),
            previous_sales.cast("double").alias("last_sales"),
            (is_active * avg_sales).alias("usual_sales"),
            (is_active * avg_quota).alias("usual_quota"),
        )
    )


def train(history: DataFrame, quarter: date = FORECAST_QUARTER) -> PipelineModel:
    """Fit the model for `quarter`, using only earlier data to avoid leakage."""
    past_examples = build_examples(history, quarter).where(col("target") < quarter)
    scale = F.abs("usual_sales") + F.abs("usual_quota") + _MIN_SCALE
    train_df = past_examples.select(
        *_FEATURES, col("actual_sales").cast("double"), 1 / scale
    )
    # Weak prior: one synthetic example per feature, so the model defaults to the features' mean when data is sparse.
    num_features = len(_FEATURES)
    one_hot_cols = [
        (col("id") == index).cast("double") for index in range(num_features)
    ]
    prior_df = history.sparkSession.range(0, num_features, numPartitions=1).select(
        *one_hot_cols, lit(1 / num_features), lit(1.0)
    )
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        LinearRegression(weightCol="weight", fitIntercept=False, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(
        train_df.union(prior_df).toDF(*_FEATURES, "label", "weight")
    )


def forecast(
    model: PipelineModel, history: DataFrame, known_sellers: DataFrame, quarter: date
) -> DataFrame:
    """Return each seller's forecast for `quarter`, with their actual and previous-quarter sales."""
    predictions = model.transform(
        build_examples(history, quarter).where(col("target") == quarter)
    )
    return known_sellers.join(predictions, "sales_person_id", "left").select(
        "sales_person_id",
        coalesce_zero("previous_sales").alias("previous_sales"),
        coalesce_zero("actual_sales").alias("actual_sales"),
        F.round(greatest("prediction", lit(0.0)), 2).alias("forecast"),
    )


def run_forecast_seller_sales(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    quarter: date = FORECAST_QUARTER,
) -> DataFrame:
    """Train and save the sales model, then forecast each seller's sales for one quarter."""
    extracts = Extracts(spark, source_dir)
    history = materialize(quarterly_history(extracts))
    model = train(history, quarter)
    model.save(model_dir or f"{generate_scratch_path(spark)}/sales_forecast_model")
    return forecast(model, history, sellers(extracts), quarter)
