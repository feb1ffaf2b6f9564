"""Chat formatting by prefix-target expansion, using Spark SQL functions.

Each assistant turn becomes a separate training example: all earlier turns are the context, and loss is computed only on
that reply. The template is::

    <s>[SYS]system text[/SYS][INST]user text[/INST]assistant text</s>[ROLE]any other role[SAYS]its text[/ROLE]

Control strings inside a text or role are escaped with a backslash after their first character, even if they already
have backslashes there. This leaves no unescaped control strings, is fully reversible, and changes no other text.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    expr,
    lead,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from dugout.operators.relational import aggregate, union_by_name
from dugout.session import shuffle_partitions

EXAMPLES_PER_TASK = 64

_BOS_TOKEN = "<s>"
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
_ROLE = "[ROLE]"
_SAYS = "[SAYS]"
_END_ROLE = "[/ROLE]"
CONTROL_STRINGS = (
    _BOS_TOKEN,
    *(token for tokens in _ROLE_DELIMITERS.values() for token in tokens if token),
    _ROLE,
    _SAYS,
    _END_ROLE,
)

_CONTROL_SUFFIX_LOOKAHEAD = (
    r"(?=\\*+(?:" + "|".join(re.escape(token[1:]) for token in CONTROL_STRINGS) + "))"
)
_TURN_PATTERN = (
    "(?s).*?(?:"
    + "|".join(
        map(
            re.escape, [*(suffix for _, suffix in _ROLE_DELIMITERS.values()), _END_ROLE]
        )
    )
    + ")"
)


def escape(text: Column) -> Column:
    return regexp_replace(text, r"[<\[]" + _CONTROL_SUFFIX_LOOKAHEAD, r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"([<\[])\\" + _CONTROL_SUFFIX_LOOKAHEAD, "$1")


def _format_turn(role: Column, text: Column) -> Column:
    formatted = concat(
        lit(_ROLE), escape(role), lit(_SAYS), escape(text), lit(_END_ROLE)
    )
    for name, (prefix, suffix) in _ROLE_DELIMITERS.items():
        formatted = when(
            role == name, concat(lit(prefix), escape(text), lit(suffix))
        ).otherwise(formatted)
    return formatted


def _parse_turn(formatted: Column) -> Column:
    def strip_delimiters(prefix: str, suffix: str) -> Column:
        return substring(
            formatted, len(prefix) + 1, length(formatted) - len(prefix + suffix)
        )

    def build_turn(role: Column, text: Column) -> Column:
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    parsed = build_turn(
        *(
            substring_index(strip_delimiters(_ROLE, _END_ROLE), _SAYS, side)
            for side in (1, -1)
        )
    )
    for name, (prefix, suffix) in _ROLE_DELIMITERS.items():
        parsed = when(
            formatted.endswith(suffix),
            build_turn(lit(name), strip_delimiters(prefix, suffix)),
        ).otherwise(parsed)
    return parsed


def parse_turns(example: Column) -> Column:
    """Parse an example's text into an array of unescaped (role, text) structs."""
    body = substr(example, lit(len(_BOS_TOKEN) + 1))
    return transform(regexp_extract_all(body, lit(_TURN_PATTERN), 0), _parse_turn)


def loss_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def _build_transcripts(
    turns_df: DataFrame, keep_unanswered: bool, train_end_mark: bool
) -> DataFrame:
    """Return one row per conversation with its formatted ``transcript`` and example boundaries (``cuts``)."""
    normalised_df = turns_df.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    formatted_df = normalised_df.repartition("conv_id").withColumn(
        "formatted", _format_turn(col("role"), col("text"))
    )
    formatted_df = formatted_df.withColumns(
        {
            "stop": (
                len(_BOS_TOKEN) + F.sum(length("formatted")).over(cumulative_window)
            ).cast("int"),
            "is_last": lead(lit(True)).over(turn_window).isNull(),
        }
    )
    is_reply = col("role") == "assistant"
    end_offset = col("stop")
    excluded_suffix_len = 0 if train_end_mark else len(_ROLE_DELIMITERS["assistant"][1])
    boundary = struct(
        end_offset,
        when(is_reply, end_offset - length("formatted"))
        .otherwise(end_offset)
        .alias("loss_start"),
        when(is_reply, end_offset - excluded_suffix_len)
        .otherwise(end_offset)
        .alias("loss_end"),
        "is_last",
    )
    return aggregate(
        formatted_df.withColumn(
            "cut", when(is_reply | (col("is_last") & keep_unanswered), boundary)
        ),
        ["conv_id"],
        f"concat_ws('', '{_BOS_TOKEN}', sort_array(collect_list(struct(stop, formatted))).formatted) AS transcript",
        "sort_array(collect_list(cut)) AS cuts",
    )


def _explode_examples(transcripts_df: DataFrame) -> DataFrame:
    """Explode each ``transcript`` into one example per entry in ``cuts``, numbered from ``first``."""
    return transcripts_df.selectExpr(
        "conv_id", "first", "transcript", "posexplode(cuts) AS (place, cut)"
    ).selectExpr(
        "conv_id",
        "first + place AS example",
        "left(transcript, cut.stop) AS text",
        "cut.loss_start",
        "cut.loss_end",
        "cut.is_last",
    )


def expand_examples_by_size(
    turns_df: DataFrame,
    keep_unanswered: bool = False,
    train_end_mark: bool = False,
    examples_per_task: int = EXAMPLES_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``expand_examples`` as two DataFrames, for short and long conversations.

    Short conversations have at most ``examples_per_task`` examples. Their DataFrame is still partitioned by conv_id, so
    grouping on it needs no shuffle. A union of the two would have to be shuffled again.
    """
    transcripts_df = _build_transcripts(turns_df, keep_unanswered, train_end_mark)
    is_long = size("cuts") > examples_per_task
    batches_df = (
        transcripts_df.filter(is_long)
        .selectExpr(
            "*", f"explode(sequence(0, size(cuts) - 1, {examples_per_task})) AS first"
        )
        .withColumn("cuts", expr(f"slice(cuts, first + 1, {examples_per_task})"))
        .withColumn("transcript", expr("left(transcript, element_at(cuts, -1).stop)"))
        .repartition(shuffle_partitions(turns_df.sparkSession), "conv_id", "first")
    )
    return _explode_examples(
        transcripts_df.filter(~is_long).withColumn("first", lit(0))
    ), _explode_examples(batches_df)


def expand_examples(
    turns_df: DataFrame,
    keep_unanswered: bool = False,
    train_end_mark: bool = False,
    examples_per_task: int = EXAMPLES_PER_TASK,
) -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` rows into one training example per assistant turn.

    Returns conv_id, example (zero-based), text, loss_start, loss_end and is_last, which is true if the example contains
    the whole conversation. The loss mask covers code points ``[loss_start, loss_end)``: the reply, plus its end token
    if ``train_end_mark`` is set. With ``keep_unanswered``, a conversation that doesn't end in a reply gets an extra
    example with an empty mask, so that no turn is lost.

    Each example contains all earlier turns, so a conversation must fit in a single value. Output size is quadratic in
    conversation length, so long conversations are repartitioned in batches of ``examples_per_task`` to limit skew.

    Null text and role are treated as empty, and texts are never truncated. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows become repeated turns. Rows with a null conv_id form one conversation. Other
    columns are ignored, and empty input produces no examples.
    """
    return union_by_name(
        expand_examples_by_size(
            turns_df, keep_unanswered, train_end_mark, examples_per_task
        )
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute conversation checksums from examples built with ``keep_unanswered``, to verify formatting is lossless.

    Returns conv_id, n_turns, turns_sha256 (over each turn's role and text, each followed by a newline), loss_chars and
    loss_sha256 (over all loss-mask texts in order), formatted_chars (summed over all examples) and n_examples.
    """
    turns = when(col("is_last"), parse_turns(col("text")))
    parsed_df = examples.select(
        "conv_id",
        "example",
        length("text").alias("chars"),
        loss_text().alias("loss"),
        turns.alias("turns"),
    )
    turns_text = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return aggregate(
        parsed_df.selectExpr(
            "* EXCEPT (turns)",
            "array_size(turns) AS n_turns",
            f"sha2({turns_text}, 256) AS digest",
        ),
        ["conv_id"],
        "bigint(max(n_turns)) AS n_turns",
        "max(digest) AS turns_sha256",
        "concat_ws('', sort_array(collect_list(struct(example, loss))).loss) AS loss",
        "sum(chars) AS formatted_chars",
        "count(*) AS n_examples",
    ).selectExpr(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )
