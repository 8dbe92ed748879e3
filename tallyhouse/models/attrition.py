"""Employee attrition model: logistic regression on job title, tenure, pay type and leave hours."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnotnull,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    signum,
)

from tallyhouse.analytics.workforce import REPORTING_DATE
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import generate_scratch_path

HOLDOUT_MODULUS = 5
TITLE_WORD_BUCKETS = 512
REGULARISATION = 0.01


def label_employees(employee: DataFrame) -> DataFrame:
    """Add the `has_left` label and a `held_out` flag for the 20% of employees reserved for evaluation."""
    return employee.withColumns(
        {
            "held_out": col("business_entity_id") % HOLDOUT_MODULUS == 0,
            "has_left": ~col("current_flag"),
        }
    )


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the model on labelled employees outside the holdout set."""
    examples = labelled.where(~col("held_out") & isnotnull("has_left"))
    # Add one placeholder row per class, with null features, so the model can be fitted on little or no data.
    placeholders = labelled.sparkSession.range(0, 2, numPartitions=1).select(
        (col("id") == 1).alias("has_left")
    )
    training_df = _with_features(
        examples.unionByName(placeholders, allowMissingColumns=True)
    )
    stages = [
        HashingTF(
            inputCol="title_words",
            outputCol="title",
            numFeatures=TITLE_WORD_BUCKETS,
            binary=True,
        ),
        VectorAssembler(
            inputCols=[*_numeric_features(), "title"], outputCol="all_features"
        ),
        # Drop unused hash buckets, which would make the solver's equations singular.
        VarianceThresholdSelector(featuresCol="all_features", outputCol="features"),
        # This solver converges in a few iterations, and to the same model regardless of partitioning.
        GeneralizedLinearRegression(
            family="binomial", regParam=REGULARISATION, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        training_df.withColumn("label", col("has_left").cast("double"))
    )


def score(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Predict `leave_probability` for every employee, including those with missing features or unseen titles."""
    # Round because partial sums are merged in nondeterministic order, so the last digits vary between runs.
    probability = F.round("prediction", 6)
    return model.transform(_with_features(labelled)).select(
        col("business_entity_id").alias("employee_id"),
        "held_out",
        "has_left",
        probability.alias("leave_probability"),
    )


def _numeric_features() -> dict[str, Column]:
    base_features = {
        "service": datediff(lit(REPORTING_DATE), "hire_date") / (5 * 365),
        "salaried": col("salaried_flag").cast("double"),
        "vacation": col("vacation_hours") / 20,
        "sick_leave": col("sick_leave_hours") / 20,
    }
    features = {}
    for name, value in base_features.items():
        # A signed log transform limits the influence of outliers while keeping distinct values distinct.
        features[name] = coalesce(signum(value) * log1p(F.abs(value)), lit(0.0))
        features[f"{name}_unknown"] = value.isNull().cast("double")
    return features


def _with_features(employee: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower(coalesce("job_title", lit(""))), lit(r"\S+"), 0)
    return employee.withColumns({**_numeric_features(), "title_words": words})


def run_predict_attrition(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save the attrition model, and score every employee with it."""
    labelled = label_employees(Extracts(spark, source_dir)["employee"])
    model = train(labelled)
    model.save(model_dir or f"{generate_scratch_path(spark)}/attrition_model")
    return score(model, labelled)
