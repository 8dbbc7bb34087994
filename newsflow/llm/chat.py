"""Convert conversations to training examples by prefix-target expansion, using only DataFrame functions.

Each assistant turn becomes one example. Its text contains all turns up to and including that reply, and only the
reply is trainable. A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.

Text is escaped to prevent marker injection: wherever ``<`` is followed by zero or more backslashes and ``|``, one
more backslash is inserted. Parsing removes it. Roles are percent-encoded, which leaves standard roles unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lead,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    url_decode,
    url_encode,
    when,
    zip_with,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TARGET_ROLE = "assistant"

# Output size is quadratic in conversation length, so long conversations are split across tasks.
EXAMPLES_PER_TASK = 256

_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def expand_conversations(
    turns: DataFrame,
    keep_unanswered: bool = False,
    train_on_end: bool = False,
    examples_per_task: int = EXAMPLES_PER_TASK,
) -> DataFrame:
    """Build one example per assistant row of ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, the zero-based index ``example``, ``n_turns``, ``text``, the loss mask as the code point
    range ``[loss_start, loss_stop)`` of that text, and ``is_last``. The mask covers the reply, plus its end marker
    if ``train_on_end`` is set. Turns after the last reply are dropped unless ``keep_unanswered`` is set, which adds
    the full conversation as an example with an empty mask.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are separate turns.
    A null text or role is treated as empty. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored. The last example contains the full conversation, so each conversation must fit in a single row.
    """
    conversations = _format_transcripts(turns, keep_unanswered, train_on_end)
    n_examples = size("targets")
    chunk_start = explode(sequence(lit(0), n_examples - 1, lit(examples_per_task)))
    single_chunk = conversations.filter(n_examples <= examples_per_task).withColumn(
        "first", lit(0)
    )
    multi_chunk = conversations.filter(n_examples > examples_per_task).withColumn(
        "first", chunk_start
    )
    n_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = single_chunk.unionByName(
        multi_chunk.repartition(n_partitions, "conv_id", "first")
    )

    chunk_targets = posexplode(
        F.slice("targets", col("first") + 1, examples_per_task)
    ).alias("place", "target")
    example_idx = col("first") + col("place")
    return chunks.select("*", chunk_targets).select(
        "conv_id",
        example_idx.alias("example"),
        "target.n_turns",
        substring("transcript", lit(1), col("target.stop")).alias("text"),
        "target.loss_start",
        "target.loss_stop",
        (example_idx == n_examples - 1).alias("is_last"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted transcript back into an array of the original ``(role, text)`` turns."""

    def decode_turn(role: Column, body: Column) -> Column:
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    return zip_with(
        *(regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)),
        decode_turn,
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        substring("text", col("loss_start") + 1, col("loss_stop") - col("loss_start"))
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _format_transcripts(
    turns: DataFrame, keep_unanswered: bool, train_on_end: bool
) -> DataFrame:
    """Format each conversation once and collect its examples' offsets in ``targets``, using a single shuffle."""
    role, text = (coalesce(col(name), lit("")).alias(name) for name in ("role", "text"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    formatted_turn = concat(
        lit(TURN_START), url_encode("role"), lit("\n"), "body", lit(f"{TURN_END}\n")
    )
    turns_with_offsets = (
        turns.select("conv_id", "turn", role, text)
        .repartition("conv_id")
        .withColumn("body", escape(col("text")))
        .withColumn("block", formatted_turn)
        .withColumns(
            {
                "n_turns": row_number().over(turn_window),
                "stop": F.sum(length("block")).over(cumulative_window).cast("int"),
                "ends": lead("role").over(turn_window).isNull(),
            }
        )
    )
    is_reply = col("role") == TARGET_ROLE
    body_stop = col("stop") - len(TURN_END) - 1
    loss_stop = body_stop + len(TURN_END) if train_on_end else body_stop
    target = struct(
        "n_turns",
        "stop",
        when(is_reply, body_stop - length("body"))
        .otherwise(col("stop"))
        .alias("loss_start"),
        when(is_reply, loss_stop).otherwise(col("stop")).alias("loss_stop"),
    )
    return turns_with_offsets.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "block")))["block"], ""
        ).alias("transcript"),
        sort_array(
            collect_list(when(is_reply | col("ends") & keep_unanswered, target))
        ).alias("targets"),
    )
