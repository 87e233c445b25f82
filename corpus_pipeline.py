"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every
stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.llm import mixing, near_dedup, packing, quality, queries, suffix_dedup
from reviewmill.session import Scratch


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on the ``labels`` table."""
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    return quality.drop_rejected(docs, queries.score_with_defaults(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs, near_dedup.find_near_duplicates(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 bytes or more, keeping each only in its first document."""
    return suffix_dedup.remove_spans(docs, suffix_dedup.find_repeated_spans(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source mix."""
    return mixing.apply_mix(docs, queries.plan_default_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, sequence and offset."""
    return packing.pack_pieces(
        queries.tokenize_with_defaults(docs), queries.SEQUENCE_TOKENS
    ).pieces


STAGES = [
    ("quality_classifier", keep_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents", spread=True)
    *filters, (_, last_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filters:
            docs = scratch.table(stage(spark, docs, sf_dir))
        # Packing writes its result to its own tables, which outlive the scratch space.
        return last_stage(spark, docs, sf_dir)
