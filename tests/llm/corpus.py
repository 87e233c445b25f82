"""Small test corpora. All texts are synthetic."""

from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from reviewmill.llm.tokenizing import DEFAULT_TOKENIZER, tokenizer_path
from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\f",
    "one",
    "Same words, twice.",
    "Same words, twice.",
    "naïve café é ́ ΟΔΟΣ İ 한국어 😀  x \ny　 z\x1c \x85 w",
    "it's <|endoftext|> 'LL a.b,c ... 3.14 \x00",
    "x" * 3_000,
]

# Intermediate and output column names used by the operators.
_INTERNAL_COLUMN_NAMES = (
    "text_key size score predicted count node component kept key row part version spans copies "
    "block target start length ids offset sequence_id n_tokens tree edits vector kind content "
    "column rank written end first examples rendered n_turns quality"
).split()
_SYLLABLES = "ka lo mi nu pe ra si to vu é ö an el is or um".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate plausible-looking text. Texts from different seeds share no long passages."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." if i % 11 == 10 else word for i, word in enumerate(words)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    extra_columns = [
        name for name in [*_INTERNAL_COLUMN_NAMES, "odd.name"] if name not in df.columns
    ]
    return df.select("*", *[lit("extra").alias(name) for name in extra_columns])


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    """Encode the full text in a single tokenizer call."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using depth-first search."""
    adjacency, component_ids = defaultdict(set), {}
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids
