"""Mix sources to target weights by balanced sampling.

Each document's expected number of copies is ``target / source_size``. The integer part is
guaranteed, and the cube method selects which documents get one extra copy, so that both the word
count and the document count sampled from each source match their expected values.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reviewmill.llm import cube, frames
from reviewmill.llm.arrays import to_bytes_and_offsets
from reviewmill.llm.words import word_counts
from reviewmill.operators.skew import broadcast_if_small
from reviewmill.session import checkpoint_to_table, get_shuffle_partitions

_SIZES_SCHEMA = "doc_id long, text_key long, source string, size long"
_UNITS_SCHEMA = f"{_SIZES_SCHEMA}, n_rows long, source_size long, target double, certain long, chance double"


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = [
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    ]
    return coalesce(*cases, lit(default))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def plan_mix(
    documents: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    block_units: int = 4_096,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``total_share`` times the total word count is allocated to sources by ``weight``,
    an expression over a table with one row per ``source`` and its ``source_size``. Each target is
    capped at ``max_repeats`` times the source size; the excess is redistributed by weight. The
    result has one row per distinct ``doc_id``, ``text_key`` and ``source``, with ``n_rows``,
    ``size`` in words, ``source_size``, ``target`` and ``copies``. It depends on ``seed``, but not
    on the order or partitioning of the input.

    Each source is hash-partitioned into blocks of about ``block_units`` units, which run the
    flight phase in parallel. Undecided units are merged into fewer blocks and the phase repeats,
    until one small block per source remains for the landing phase.

    A null text has size 0, and a null source is treated as its own source. A source with no words,
    or with a null or non-positive weight, has target 0 and is excluded from the mix. Duplicate
    rows are all counted and share one sampling decision. A null ``doc_id`` is treated as a regular
    id. Empty input produces an empty plan. Other columns are ignored.
    """
    if block_units < 2 * cube.LANDING_UNITS:
        raise ValueError(f"block_units must be at least {2 * cube.LANDING_UNITS}")
    spark = documents.sparkSession
    with frames.workspace(spark) as scratch:
        units = scratch.table(_build_sampling_units(documents))
        sources = scratch.table(
            _compute_source_targets(units, weight, total_share, max_repeats)
        )
        max_units, n_sources = sources.agg(F.max("units"), count("*")).first()
        sources = broadcast_if_small(
            sources, coalesce(octet_length("source"), lit(0)) + 64
        )
        units, source = frames.join_as_struct(units, sources, {"source": col("source")})
        rate = coalesce(try_divide(source["target"], source["source_size"]), lit(0.0))
        unit_hash = xxhash64(lit(seed), "doc_id", "text_key")
        pending = units.select(
            *("doc_id", "text_key", "source", "size", "n_rows"),
            source["source_size"].alias("source_size"),
            source["target"].alias("target"),
            floor(rate).alias("certain"),
            (rate - floor(rate)).alias("chance"),
            pmod(unit_hash, ceil(source["units"] / block_units)).alias("block"),
        )
        n_blocks, fan_in = (
            math.ceil((max_units or 0) / block_units),
            block_units // cube.LANDING_UNITS,
        )
        is_undecided = (col("chance") > 0) & (col("chance") < 1)
        decided = []
        while n_blocks > 1:
            flight_df = scratch.table(
                _run_cube_phases(pending, [cube.fly], seed, n_sources * n_blocks)
            )
            decided.append(flight_df.filter(~is_undecided))
            pending = flight_df.filter(is_undecided).withColumn(
                "block", floor(col("block") / fan_in)
            )
            n_blocks = math.ceil(n_blocks / fan_in)
        decided.append(
            _run_cube_phases(pending, [cube.fly, cube.land], seed, n_sources)
        )
        return checkpoint_to_table(
            reduce(DataFrame.unionByName, decided)
            .withColumn("copies", col("certain") + col("chance").cast("long"))
            .drop("certain", "chance", "block")
        )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``documents`` by its copy count in ``plan``, keeping all columns."""
    source_key = xxhash64(col("source").cast("string"))
    selected = plan.filter(col("copies") > 0).select(
        "doc_id", "text_key", source_key.alias("source_key"), "copies"
    )
    join_keys = {
        "doc_id": frames.doc_id(),
        "text_key": frames.text_key(),
        "source_key": source_key,
    }
    joined_df, plan_entry = frames.join_as_struct(
        documents, broadcast_if_small(selected), join_keys
    )
    row = struct(*frames.columns_with_replacements(documents))
    return joined_df.select(inline(array_repeat(row, plan_entry["copies"].cast("int"))))


def _build_sampling_units(documents: DataFrame) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> list:
        return [*batch.columns[:3], word_counts(*to_bytes_and_offsets(batch["text"]))]

    texts = documents.select(
        frames.doc_id(),
        frames.text_key(),
        col("source").cast("string"),
        frames.text_bytes(),
    )
    sizes = frames.map_texts(texts, count_words, _SIZES_SCHEMA)
    return sizes.groupBy(sizes.columns).agg(count("*").alias("n_rows"))


def _compute_source_targets(
    units: DataFrame, weight: Column, total_share: float, max_repeats: float
) -> DataFrame:
    """Allocate words by water-filling: each source gets ``level * weight``, capped at its limit.

    Sources are ordered by the level at which they saturate. Each yields a candidate level: the
    budget left after saturating all earlier sources, divided by the remaining weight. No candidate
    exceeds the true level and one equals it, so the maximum is used.
    """
    limit = when(col("weight") > 0, col("source_size") * float(max_repeats)).otherwise(
        0.0
    )
    saturation_window = Window.orderBy(try_divide("limit", "weight"), "source")
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(full_window) * float(total_share)
    remaining_words = budget - zeroifnull(F.sum("limit").over(preceding_window))
    remaining_weight = F.sum("weight").over(full_window) - zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    level = F.max("proposal").over(full_window)
    return (
        units.groupBy("source")
        .agg(
            F.sum(col("size") * col("n_rows")).alias("source_size"),
            count("*").alias("units"),
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("limit", limit)
        .withColumn("proposal", try_divide(remaining_words, remaining_weight))
        .withColumn("target", least("limit", level * col("weight")))
        .select("source", "units", "source_size", "target")
    )


def _run_cube_phases(
    units: DataFrame, phases: list[Callable], seed: int, n_groups: int
) -> DataFrame:
    """Run the given cube method phases on each block of each source."""

    def sample_block(block: pa.Table) -> list:
        block = block.sort_by([("text_key", "ascending"), ("doc_id", "ascending")])
        rng = np.random.default_rng([abs(seed), abs(block["text_key"][0].as_py())])
        probs, n_rows, sizes = (
            block[name].to_numpy() for name in ("chance", "n_rows", "size")
        )
        for phase in phases:
            probs = phase(probs, n_rows, n_rows * sizes, rng)
        return [
            probs if name == "chance" else block[name] for name in block.column_names
        ]

    n_partitions = min(n_groups, get_shuffle_partitions(units.sparkSession))
    return frames.map_groups(
        units,
        ["source", "block"],
        sample_block,
        f"{_UNITS_SCHEMA}, block long",
        n_partitions,
    )
