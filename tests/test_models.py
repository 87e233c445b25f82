"""Test that models beat their baselines on held-out data and handle empty training sets."""

from datetime import UTC, date, datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import bool_and, col

from reviewmill import schemas
from reviewmill.models import rating, sentiment
from reviewmill.queries import models, sql
from tests.builders import NEGATIVE, NEUTRAL, POSITIVE, make_df, collect_sorted_rows
from tests.comparison import assert_same_table, run_sql

EARLY, CUT = date(2024, 1, 1), date(2025, 1, 1)


def report(spark, output):
    return spark.read.json(f"{output}/report").first()


def test_sentiment_model_beats_majority_class_baseline(spark, medium_dir, output):
    predictions_df = models.sentiment_model(spark, medium_dir, output)
    test = predictions_df.where("role = 'test'").toPandas()
    accuracy = (test.predicted == test.sentiment).mean()
    baseline_accuracy = test.sentiment.value_counts(normalize=True).max()

    assert accuracy > baseline_accuracy + 0.2
    assert report(spark, output).asDict() == pytest.approx(
        {
            "test_rows": len(test),
            "accuracy": accuracy,
            "baseline_accuracy": baseline_accuracy,
        }
    )
    saved_model = PipelineModel.load(f"{output}/model")
    rescored_df = sentiment.predict(saved_model, predictions_df.select("clean_text"))
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        predictions_df, *rescored_df.columns
    )


def test_rating_model_beats_mean_baseline(spark, medium_dir, output):
    predictions = models.rating_model(spark, medium_dir, output).toPandas()
    train = predictions[predictions.role == "train"]
    test = predictions[predictions.role == "test"]
    rmse = ((test.predicted_rating - test.rating) ** 2).mean() ** 0.5
    baseline_rmse = ((train.rating.mean() - test.rating) ** 2).mean() ** 0.5

    assert predictions.predicted_rating.between(1, 5).all()
    assert rmse < 0.75 * baseline_rmse
    assert report(spark, output).asDict() == pytest.approx(
        {"test_rows": len(test), "rmse": rmse, "baseline_rmse": baseline_rmse}
    )


def test_completion_time_model_beats_median_baseline(spark, medium_dir, output):
    predictions = models.completion_time_model(spark, medium_dir, output).toPandas()
    train = predictions[predictions.role == "train"]
    test = predictions[predictions.role == "test"]
    mae = (test.predicted_seconds - test.aggregation_seconds).abs().mean()
    baseline_mae = (
        (train.aggregation_seconds.median() - test.aggregation_seconds).abs().mean()
    )

    assert (predictions.predicted_seconds >= 0).all()
    assert mae < 0.8 * baseline_mae
    assert report(spark, output).mae == pytest.approx(mae)


def test_completion_features_match_exact_stage_latencies(spark, odd_dir, output):
    statement = f"""
        SELECT run_id,
               max(seconds) FILTER (step = 'collection') AS collection_seconds,
               max(seconds) FILTER (step = 'transform') AS transform_seconds,
               max(seconds) FILTER (step = 'aggregation') AS aggregation_seconds
        FROM ({sql.build_statement("stage_latencies")})
        WHERE seconds <= 300
        GROUP BY run_id
        HAVING collection_seconds IS NOT NULL AND transform_seconds IS NOT NULL
    """
    predictions_df = models.completion_time_model(spark, odd_dir, output)
    assert_same_table(
        predictions_df.drop("role", "predicted_seconds"), run_sql(statement, odd_dir)
    )


@pytest.mark.parametrize(
    ("written", "role", "label", "stars"),
    [(EARLY, "train", NEGATIVE, 2.0), (CUT, "test", NEUTRAL, 3.0)],
)
def test_trains_only_on_labelled_rows_before_cutoff(
    spark, output, written, role, label, stars
):
    columns = ("review_id", "clean_text", "sentiment", "rating", "review_date")
    rows = [
        ("1", "same words", NEGATIVE, 2.0, written),
        ("2", "same words", POSITIVE, 5.0, CUT),
        ("3", "same words", POSITIVE, 5.0, None),
        ("4", "", "mixed", 10.0, EARLY),
        ("5", None, POSITIVE, 5.0, EARLY),
    ]
    reviews_df = make_df(
        spark, schemas.REVIEWS, [dict(zip(columns, row)) for row in rows]
    )
    roles = [("1", role), ("2", "test"), ("3", "test"), ("4", "fill")]

    labelled_df = sentiment.label_reviews(reviews_df, CUT, f"{output}/sentiment")
    assert collect_sorted_rows(labelled_df, "review_id", "role", "predicted") == [
        (*r, label) for r in roles
    ]
    rated_df = rating.predict_ratings(reviews_df, CUT, f"{output}/rating")
    assert collect_sorted_rows(rated_df, "review_id", "role", "predicted_rating") == [
        (*r, stars) for r in roles
    ]


def test_completion_time_model_handles_empty_training_set(spark, odd_dir, output):
    predictions_df = models.completion_time_model(
        spark, odd_dir, output, datetime(2000, 1, 1, tzinfo=UTC)
    )
    assert predictions_df.agg(
        bool_and(col("predicted_seconds").between(0, 300))
    ).first()[0]
