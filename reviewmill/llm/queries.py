"""Predefined queries, each running one operator over a full table in a data directory.

Large operator outputs are reported as digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    explode,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reviewmill.llm import (
    chat,
    embedding_dedup,
    mixing,
    near_dedup,
    packing,
    quality,
    search,
    suffix_dedup,
    token_files,
)
from reviewmill.llm.tokenizing import tokenizer_path
from reviewmill.session import resolve_output_dir
from reviewmill.sources.tables import read_repartitioned, table_path

SEQUENCE_TOKENS = 2048

_FILE_END_ID = 2
_SEQUENCE_END_ID = 0


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its inferred schema. If ``spread`` is set, repartition to use all cores."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    return read_repartitioned(spark, path, df.schema) if spread else df


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def score_with_defaults(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score document quality, training on the labels that are not held out."""
    return quality.score_quality(documents, labels.filter(~is_held_out()))


def plan_default_mix(documents: DataFrame) -> DataFrame:
    """Plan a 1.5-epoch mix with source weights 3, 1, 2, 3, ..., using each source at most twice."""
    weight = mixing.cyclic_weights([3, 1, 2])
    return mixing.plan_mix(documents, weight, total_share=1.5, max_repeats=2)


def tokenize_with_defaults(documents: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that fit a training sequence."""
    return packing.tokenize_and_split(
        documents, tokenizer_path(), _SEQUENCE_END_ID, SEQUENCE_TOKENS
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files and return each document's position and checksum."""
    output_dir = resolve_output_dir(spark, output)
    documents = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(documents, output_dir, tokenizer_path(), _FILE_END_ID)
    stored_tokens = token_files.read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and trainable text parsed back from the output."""
    examples = chat.expand_conversations(turns, keep_unanswered=True)
    # Process split conversations separately so that only they need a second shuffle.
    is_split = col("is_split")
    return _digest_examples(examples.filter(~is_split)).union(
        _digest_examples(examples.filter(is_split))
    )


def _digest_examples(examples: DataFrame) -> DataFrame:
    parsed_turns = when(col("is_last"), chat.parse_turns(col("text"))).alias("turns")
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    loss_text = concat_ws(
        "", sort_array(collect_list(struct("n_turns", "loss")))["loss"]
    )
    return (
        examples.select(
            "conv_id",
            "n_turns",
            parsed_turns,
            chat.loss_text().alias("loss"),
            length("text").alias("n"),
        )
        .withColumn("count", array_size("turns"))
        .withColumn("turns", sha2(array_join(lines, ""), 256))
        .groupBy("conv_id")
        .agg(
            F.max("count").cast("long").alias("n_turns"),
            F.max("turns").alias("turns_sha256"),
            F.sum(length("loss")).alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            F.sum("n").alias("formatted_chars"),
            count("*").alias("n_examples"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target under the default mix."""
    plan = plan_default_mix(read_corpus_table(spark, data_dir, "documents"))
    copies_per_row = array_repeat("copies", col("n_rows").cast("int"))
    exploded_plan = plan.withColumn("copies", explode(copies_per_row))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return exploded_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return each piece's placement and checksum."""
    pieces = tokenize_with_defaults(
        read_corpus_table(spark, data_dir, "documents", spread=True)
    )
    digests = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(digests, SEQUENCE_TOKENS).pieces


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return embedding_dedup.find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag those whose labels were held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents", spread=True)
    scores = score_with_defaults(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return near_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents", spread=True)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of at least 50 bytes that occur in an earlier document, and hash the rest."""
    documents = read_corpus_table(spark, data_dir, "documents", spread=True)
    removed_bytes = col("n_bytes") - length("kept")
    return suffix_dedup.cut_spans(
        documents, suffix_dedup.find_repeated_spans(documents)
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches among all embeddings for each ``vec_id`` divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search.search_top_k(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, k=20
    )
