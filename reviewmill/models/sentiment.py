"""Train a text classifier on externally supplied sentiment labels to fill in the missing ones."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, count_if, lit, zeroifnull

from reviewmill.models import training
from reviewmill.models.training import TEST, TRAIN, has_role
from reviewmill.operators.statistics import SENTIMENT_LABELS, is_labelled

_NUM_FEATURES = 1 << 16
_PASSTHROUGH_COLUMNS = ("review_id", "job_id", "review_date", "clean_text", "sentiment")


def label_reviews(reviews: DataFrame, test_start: date, output_dir: str) -> DataFrame:
    """Train on labelled reviews dated before ``test_start`` and score every review with text."""
    role = training.role(is_labelled(), col("review_date") < test_start, "fill")
    input_df = reviews.filter(col("clean_text").isNotNull()).select(
        *_PASSTHROUGH_COLUMNS, role.alias("role")
    )
    model = fit(input_df.filter(has_role(TRAIN)))
    return training.save_run(model, predict(model, input_df), evaluate, output_dir)


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a naive Bayes classifier, which needs a single pass regardless of dataset size."""
    indexer = StringIndexer(inputCol="sentiment", outputCol="label").fit(train_df)
    return training.fit(
        indexer.transform(train_df),
        training.build_text_feature_stages(_NUM_FEATURES),
        NaiveBayes(),
        finish=IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        ),
        untrained=training.build_sql_transformer(
            predicted=f"'{SENTIMENT_LABELS['neutral']}'"
        ),
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence`` score for each ``clean_text``."""
    scored = model.transform(df)
    is_trained = "probability" in scored.columns
    confidence = (
        array_max(vector_to_array(col("probability"))) if is_trained else lit(0.0)
    )
    return scored.select(*df.columns, "predicted", confidence.alias("confidence"))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the test accuracy of the model and of predicting the test set's majority class."""
    label_counts = (
        predictions.filter(has_role(TEST))
        .groupBy("sentiment")
        .agg(
            count("*").alias("rows"),
            count_if(col("predicted") == col("sentiment")).alias("hits"),
        )
    )
    return label_counts.agg(
        zeroifnull(F.sum("rows")).alias("test_rows"),
        (F.sum("hits") / F.sum("rows")).alias("accuracy"),
        (F.max("rows") / F.sum("rows")).alias("baseline_accuracy"),
    )
