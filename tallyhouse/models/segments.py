"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, greatest, lit, log1p, unix_date

from tallyhouse.analytics.customers import purchase_history
from tallyhouse.functions.dates import day_of
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize, generate_scratch_path

NUM_SEGMENTS = 5
SEED = 7

_RFM_COLUMNS = ["idle_days", "orders", "total_due"]


def compute_rfm_features(extracts: Extracts) -> DataFrame:
    """Return RFM features per customer with orders. Recency is relative to the latest order in the dataset."""
    max_order_day = (
        extracts["sales_order_header"]
        .agg(F.max(unix_date(day_of("order_date"))))
        .first()[0]
    )
    recency_days = lit(max_order_day).cast("int") - unix_date("last_order_day")
    return (
        purchase_history(extracts)
        .withColumn("idle_days", recency_days)
        .select("customer_id", *_RFM_COLUMNS)
    )


def train(rfm_df: DataFrame) -> PipelineModel:
    """Fit k-means on the log-transformed RFM features, standardized to zero mean and unit variance."""
    stages = [
        VectorAssembler(
            inputCols=[f"log_{name}" for name in _RFM_COLUMNS], outputCol="logs"
        ),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        # Unlike the default solver, the row solver handles fewer distinct customers than segments.
        KMeans(k=NUM_SEGMENTS, seed=SEED, tol=0.01, solver="row"),
    ]
    return Pipeline(stages=stages).fit(_with_log_features(rfm_df))


def assign_segments(model: PipelineModel, rfm_df: DataFrame) -> DataFrame:
    """Add each customer's `segment`, numbered from 1 in ascending order of centroid spend."""
    centroid_spend = [
        centroid[_RFM_COLUMNS.index("total_due")]
        for centroid in model.stages[-1].clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return model.transform(_with_log_features(rfm_df)).select(
        *rfm_df.columns, segment.alias("segment")
    )


def _with_log_features(rfm_df: DataFrame) -> DataFrame:
    return rfm_df.withColumns(
        {f"log_{name}": log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS}
    )


def run_segment_customers(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save a five-segment model, then assign a segment to every customer with orders."""
    rfm_df = materialize(compute_rfm_features(Extracts(spark, source_dir)))
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", lit(1))
    model = train(rfm_df)
    model.save(model_dir or f"{generate_scratch_path(spark)}/customer_segment_model")
    return assign_segments(model, rfm_df)
