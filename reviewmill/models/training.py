"""Shared training utilities: train/test splitting, text features and saving run artifacts."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.ml import PipelineModel, Predictor, Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from reviewmill.session import cached, run_concurrently
from reviewmill.sources.outbox import export

TRAIN, TEST = "train", "test"


def role(has_label: Column, is_before_cutoff: Column, default: str) -> Column:
    """Split labelled rows into ``train`` and ``test`` by time; unlabelled rows get ``default``."""
    return (
        when(has_label & is_before_cutoff, TRAIN)
        .when(has_label, TEST)
        .otherwise(default)
    )


def has_role(name: str) -> Column:
    """Return whether a row has the given role."""
    return col("role") == name


def build_sql_transformer(**expressions: str) -> SQLTransformer:
    """Build a stage that adds SQL expressions as columns, so they are saved with the model."""
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def build_text_feature_stages(
    num_features: int, extra_terms: str = "array()"
) -> list[Transformer]:
    """Build stages that hash all unigrams and bigrams of ``clean_text`` into ``features``.

    Bigrams capture Korean negation, which is a separate word before or after the verb. Feature
    hashing needs no vocabulary, so the model size does not grow with the data.
    """
    bigrams = "transform(words, (word, i) -> concat(word, ' ', coalesce(get(words, i + 1), '')))"
    statement = f"""
        SELECT * EXCEPT (words), concat(words, {bigrams}, {extra_terms}) AS terms
        FROM (SELECT *, split(lower(clean_text), r'\\s+') AS words FROM __THIS__)
    """
    return [
        SQLTransformer(statement=statement),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
    ]


def fit(
    train_df: DataFrame,
    feature_stages: list[Transformer],
    estimator: Predictor,
    finish: Transformer,
    untrained: Transformer,
    iterative: bool = False,
) -> PipelineModel:
    """Build a pipeline of the feature stages, fitted estimator and ``finish`` post-processor.

    If the training set is empty, the pipeline contains only the ``untrained`` fallback. For an
    ``iterative`` estimator, the features are computed once and cached.
    """
    if train_df.isEmpty():
        return PipelineModel([untrained])
    features_df = (
        PipelineModel(feature_stages)
        .transform(train_df)
        .select("features", estimator.getLabelCol())
    )
    with cached(features_df) if iterative else nullcontext():
        return PipelineModel([*feature_stages, estimator.fit(features_df), finish])


def save_run(
    model: PipelineModel,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> DataFrame:
    """Write ``model``, ``predictions`` and a JSON ``report`` to a new directory.

    Returns the predictions read back from storage.
    """

    def write_and_evaluate() -> DataFrame:
        saved_predictions = export(predictions, f"{output_dir}/predictions")
        export(evaluate(saved_predictions), f"{output_dir}/report", "json")
        return saved_predictions

    saved_predictions, _ = run_concurrently(
        predictions.sparkSession,
        write_and_evaluate,
        lambda: model.save(f"{output_dir}/model"),
    )
    return saved_predictions
