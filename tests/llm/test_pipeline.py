"""End-to-end tests for the corpus pipeline. The injected documents are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

import corpus_pipeline
from reviewmill.session import checkpoint_to_table
from tests.builders import make_arrow_table, make_df, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text
from tests.llm.test_packing import count_gapless_sequences, reference_chunks
from tests.llm.test_quality import LABELS_SCHEMA, TEXTS, LABEL_ROWS


def write(directory, table_name, schema, rows):
    pq.write_table(
        make_arrow_table(StructType.fromDDL(schema), rows),
        directory / f"{table_name}.parquet",
    )


def test_each_stage_applies_its_transformation(spark, tmp_path):
    shared_passage = generate_text(500, 60)
    unique_text = generate_text(501, 200)
    injected_docs = {
        100: TEXTS[1],
        101: TEXTS[79] + " and more",
        102: f"{generate_text(502, 200)}\n{shared_passage}",
        103: f"{unique_text}:{shared_passage}",
        104: None,
        105: "",
        106: generate_text(503, 30_000),
        None: generate_text(504, 50),
    }
    rows = [*enumerate(TEXTS), (2, TEXTS[2]), *injected_docs.items()]
    rows = [(*row, ["web", "books", None][i % 3]) for i, row in enumerate(rows)]
    write(tmp_path, "labels", LABELS_SCHEMA, LABEL_ROWS)
    stage_dfs = [
        corpus.with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            checkpoint_to_table(stage(spark, stage_dfs[-1], str(tmp_path)))
        )

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, cleaned, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_dfs[1:-1]
    )
    assert {row[0] for row in rows} - set(dict(filtered)) == {
        104,
        105,
        *range(0, 80, 4),
    }
    assert sorted(
        doc_id for doc_id, _ in Counter(filtered) - Counter(deduplicated)
    ) == [2, 100, 101]
    assert dict(cleaned) == dict(deduplicated) | {103: f"{unique_text}:"}
    assert set(mixed) <= set(cleaned) and max(Counter(mixed).values()) == 2
    assert Counter(row[:5] for row in collect_sorted_rows(stage_dfs[-1])) == Counter(
        reference_chunks(mixed, 2048)
    )
    count_gapless_sequences(stage_dfs[-1], 2048)


def test_sample_corpus_output_is_readable_after_scratch_cleanup(spark, small_dir):
    assert count_gapless_sequences(corpus_pipeline.run(spark, small_dir), 2048) > 50


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
    write(tmp_path, "labels", LABELS_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
