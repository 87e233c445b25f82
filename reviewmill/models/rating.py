"""Impute missing or out-of-range star ratings from review text and sentiment."""

from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, sqrt

from reviewmill.models import training
from reviewmill.models.training import TEST, TRAIN, has_role
from reviewmill.operators.statistics import has_valid_rating

_NUM_FEATURES = 1 << 16
_PASSTHROUGH_COLUMNS = ("review_id", "job_id", "review_date", "rating", "role")
_SENTIMENT_TERM = "array(concat('sentiment is ', coalesce(sentiment, '')))"


def predict_ratings(reviews: DataFrame, test_start: date, output_dir: str) -> DataFrame:
    """Train on rated reviews dated before ``test_start`` and score every review with text."""
    role = training.role(has_valid_rating(), col("review_date") < test_start, "fill")
    text_reviews = reviews.filter(col("clean_text").isNotNull()).withColumn(
        "role", role
    )
    input_df = text_reviews.select(*_PASSTHROUGH_COLUMNS, "clean_text", "sentiment")
    train_df = input_df.filter(has_role(TRAIN))
    model = fit(train_df)
    predictions = model.transform(input_df).select(
        *_PASSTHROUGH_COLUMNS, "predicted_rating"
    )
    mean_rating = train_df.agg(avg("rating")).first()[0]
    return training.save_run(
        model, predictions, partial(evaluate, baseline=mean_rating), output_dir
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit an elastic net regression. Regularization prevents overfitting to rare bigrams."""
    return training.fit(
        train_df,
        training.build_text_feature_stages(_NUM_FEATURES, _SENTIMENT_TERM),
        LinearRegression(
            labelCol="rating", regParam=0.05, elasticNetParam=0.5, maxIter=10
        ),
        finish=training.build_sql_transformer(
            predicted_rating="least(greatest(prediction, 1D), 5D)"
        ),
        untrained=training.build_sql_transformer(predicted_rating="3D"),
        iterative=True,
    )


def evaluate(predictions: DataFrame, baseline: float | None) -> DataFrame:
    """Compute the test RMSE of the model and of a constant ``baseline`` prediction."""

    def compute_rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - col("rating")) ** 2))

    return predictions.filter(has_role(TEST)).agg(
        count("*").alias("test_rows"),
        compute_rmse(col("predicted_rating")).alias("rmse"),
        compute_rmse(lit(baseline)).alias("baseline_rmse"),
    )
