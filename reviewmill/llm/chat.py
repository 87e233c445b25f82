"""Convert conversations into training examples, one per assistant turn. Runs entirely in the JVM.

A turn is rendered as ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``. Inside roles and texts, the ``<|``
prefix of every control token is split by an escape character to prevent turn injection. The
escaping is reversed losslessly when an example is parsed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    greatest,
    inline,
    lead,
    left,
    length,
    lit,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
)

from reviewmill.session import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# (plain, escaped) pairs, applied in order. U+241B (SYMBOL FOR ESCAPE) is rare in normal text.
_TEXT_ESCAPES = [("␛", "␛e"), ("<|", "<␛|")]
_ROLE_ESCAPES = [*_TEXT_ESCAPES, ("\n", "␛n")]


def expand_conversations(
    turns: DataFrame,
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_part: int = 32,
) -> DataFrame:
    """Return one example per reply, with all earlier turns as context and loss on that reply only.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each
    example has ``conv_id``, ``n_turns`` (its turn count, which orders a conversation's examples),
    ``is_last``, ``text``, and the loss mask as ``loss_start`` (0-based) and ``loss_length``, in
    code points. With ``keep_unanswered``, turns after the last reply produce one additional
    example with an empty loss mask.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form
    one conversation. Empty input produces no examples.

    Each conversation is rendered once into a single row, which its last example requires anyway.
    Output size is quadratic in conversation length, so long conversations are split across tasks.
    Each part receives only the text up to its last example. It covers ``examples_per_part``
    examples, or the square root of the example count if larger, so that the shuffle costs no more
    than generating the examples. These examples are flagged ``is_split``; all others can be
    grouped by ``conv_id`` without a shuffle.
    """
    conversations = _render_conversations(turns, trainable_role, keep_unanswered)
    n_examples = size("examples")
    part_size = greatest(lit(examples_per_part), sqrt(n_examples).cast("int"))
    part_start = explode(sequence(lit(1), n_examples, part_size)).alias("first")
    parts = (
        conversations.filter(n_examples > examples_per_part)
        .select("*", part_start)
        .withColumn("examples", F.slice("examples", col("first"), part_size))
        .withColumn("rendered", left("rendered", array_max("examples.end")))
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id", "first")
        .drop("first")
    )
    return (
        conversations.filter(n_examples <= examples_per_part)
        .withColumn("is_split", lit(False))
        .unionByName(parts.withColumn("is_split", lit(True)))
        .select("conv_id", "rendered", "last", "is_split", inline("examples"))
        .select(
            "conv_id",
            "n_turns",
            (col("n_turns") == col("last")).alias("is_last"),
            left("rendered", "end").alias("text"),
            (col("end") - len(TURN_END) - col("loss_length")).alias("loss_start"),
            "loss_length",
            "is_split",
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's text back into an array of unescaped ``role`` and ``text`` structs."""

    def parse_turn(rendered_turn: Column) -> Column:
        body = substring(rendered_turn, 1, length(rendered_turn) - len(TURN_END))
        role, content = (split(body, "\n", 2)[i] for i in (0, 1))
        return struct(_unescape(role).alias("role"), _unescape(content).alias("text"))

    rendered_turns = split(text, f"\\Q{TURN_START}\\E")
    return transform(array_remove(rendered_turns, ""), parse_turn)


def loss_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return _unescape(substring("text", col("loss_start") + 1, col("loss_length")))


def _render_conversations(
    turns: DataFrame, trainable_role: str, keep_unanswered: bool
) -> DataFrame:
    """Return each conversation's full rendered text and the end offset of each of its examples."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    escaped_text = _escape(col("text"), _TEXT_ESCAPES)
    header = concat(lit(TURN_START), _escape(col("role"), _ROLE_ESCAPES), lit("\n"))
    is_reply = col("role") == trainable_role
    is_last_turn = lead("role").over(turn_window).isNull()
    rendered_turns = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .repartition("conv_id")
        .withColumn("written", concat(header, escaped_text, lit(TURN_END)))
        .select(
            "conv_id",
            "written",
            row_number().over(turn_window).alias("n_turns"),
            F.sum(length("written")).over(running_window).cast("int").alias("end"),
            when(is_reply, length(escaped_text)).otherwise(0).alias("loss_length"),
            (is_reply | (is_last_turn & keep_unanswered)).alias("ends_example"),
        )
    )
    example = when(col("ends_example"), struct("n_turns", "end", "loss_length"))
    sorted_turns = sort_array(collect_list(struct("n_turns", "written")))["written"]
    return rendered_turns.groupBy("conv_id").agg(
        concat_ws("", sorted_turns).alias("rendered"),
        sort_array(collect_list(example)).alias("examples"),
        F.max(example["n_turns"]).alias("last"),
    )


def _escape(text: Column, escapes: list[tuple[str, str]]) -> Column:
    for plain, escaped in escapes:
        text = replace(text, lit(plain), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ROLE_ESCAPES):
        text = replace(text, lit(escaped), lit(plain))
    return text
