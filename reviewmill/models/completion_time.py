"""Predict a run's aggregation completion time from the latencies of its first two stages."""

from datetime import datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, percentile_approx, when

from reviewmill.models import training
from reviewmill.models.training import TEST, TRAIN, has_role
from reviewmill.operators.stage_metrics import stage_latencies
from reviewmill.sources.outbox import export

HORIZON_SECONDS = 300

_STEPS = ("collection", "transform", "aggregation")
_FEATURE_COLUMNS = ["collection_seconds", "transform_seconds"]
_LABEL_COLUMN = "aggregation_seconds"


def predict_completions(
    runs: DataFrame, events: DataFrame, test_start: datetime, output_dir: str
) -> DataFrame:
    """Train on runs started before ``test_start``; score all that finished the first two stages."""
    role = training.role(
        col(_LABEL_COLUMN).isNotNull(), col("started_at") < test_start, "unknown"
    )
    latencies = (
        stage_times(runs, events)
        .dropna(subset=_FEATURE_COLUMNS)
        .withColumn("role", role)
    )
    features_df = export(
        latencies.select("run_id", "role", *_FEATURE_COLUMNS, _LABEL_COLUMN),
        f"{output_dir}/features",
    )
    train_df = features_df.filter(has_role(TRAIN))
    model = fit(train_df)
    predictions = model.transform(features_df).select(
        *features_df.columns, "predicted_seconds"
    )
    median = train_df.agg(percentile_approx(_LABEL_COLUMN, 0.5)).first()[0]
    return training.save_run(
        model, predictions, partial(evaluate, baseline=median), output_dir
    )


def stage_times(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Pivot step latencies in seconds to one row per run; null beyond ``HORIZON_SECONDS``."""
    latencies = stage_latencies(runs, events, dict.fromkeys(_STEPS, HORIZON_SECONDS))
    latency_cols = [
        F.max(when(col("step") == step, col("seconds"))).alias(f"{step}_seconds")
        for step in _STEPS
    ]
    return latencies.groupBy("run_id", "started_at").agg(*latency_cols)


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit least squares in one pass. A small L2 penalty keeps it solvable with very few runs."""
    return training.fit(
        train_df,
        [VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")],
        LinearRegression(labelCol=_LABEL_COLUMN, solver="normal", regParam=0.001),
        finish=training.build_sql_transformer(
            predicted_seconds="greatest(nanvl(prediction, 0D), 0D)"
        ),
        untrained=training.build_sql_transformer(
            predicted_seconds=f"greatest({', '.join(_FEATURE_COLUMNS)})"
        ),
    )


def evaluate(predictions: DataFrame, baseline: float | None) -> DataFrame:
    """Compute the test MAE of the model and of a constant ``baseline`` prediction."""

    def compute_mae(prediction: Column) -> Column:
        return avg(F.abs(prediction - col(_LABEL_COLUMN)))

    return predictions.filter(has_role(TEST)).agg(
        count("*").alias("test_rows"),
        compute_mae(col("predicted_seconds")).alias("mae"),
        compute_mae(lit(baseline)).alias("baseline_mae"),
    )
