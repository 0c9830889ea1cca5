r"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <s>[SYS]Be brief.[/SYS][INST]Hi[MORE]Still there?[/INST][ASST]Yes.</s>[ROLE]tool[SAYS]42[/ROLE]

Consecutive turns with the same role are merged into one message, separated by `[MORE]`. Control strings in the
text are escaped with a backslash after their first character, e.g. `[\INST]`; already escaped ones get one more.
This prevents turn injection, leaves all other text unchanged, and lets `parse_turns` recover the input exactly.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    get,
    instr,
    left,
    lit,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from scoreloom.operators.dedup import number_duplicates
from scoreloom.operators.frames import with_column_no_pushdown
from scoreloom.operators.joins import materialize_if_small
from scoreloom.schemas import require_columns
from scoreloom.sources.runs import Run

TURNS_PER_EXAMPLE = 1_024

_BEGIN, _MORE, _SAYS = "<s>", "[MORE]", "[SAYS]"
_TARGET_ROLE = "assistant"
# Opening and closing message markers for each role.
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    _TARGET_ROLE: ("[ASST]", "</s>"),
}
_OTHER_OPENER, _OTHER_CLOSER = "[ROLE]", "[/ROLE]"

_OPENERS = {role: opener for role, (opener, _) in _ROLE_MARKERS.items()}
_CLOSERS = {role: closer for role, (_, closer) in _ROLE_MARKERS.items()}
_CONTROL_STRINGS = (
    _BEGIN,
    _MORE,
    _SAYS,
    _OTHER_OPENER,
    _OTHER_CLOSER,
    *_OPENERS.values(),
    *_CLOSERS.values(),
)
_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*(?:{'|'.join(re.escape(control[1:]) for control in _CONTROL_STRINGS)}))"
)


def format_conversations(
    turns: DataFrame,
    turns_per_example: int = TURNS_PER_EXAMPLE,
    learn_end_marker: bool = False,
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows into training examples.

    The output columns are conv_id, part, is_whole, n_messages, formatted and loss_spans.

    Each conversation becomes a single example (part 0) unless it has more than `turns_per_example` rows. Longer
    ones are split into parts of that many consecutive turns, so no task has to collect a huge conversation.
    `loss_spans` holds the 0-based start and length, in code points of `formatted`, of each assistant text. With
    `learn_end_marker`, it also covers the closing marker of each assistant message.

    A null text or role is treated as an empty string. Null turns sort first, ties are broken by role and then
    text, and duplicate rows are kept as separate turns. Rows with a null conv_id form one conversation. Texts are
    never truncated. Extra columns are ignored, and empty input produces empty output.
    """
    require_columns(
        turns, ["conv_id", "turn", "role", "text"], "the table of conversations"
    )
    turn = struct(
        "turn", *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    )
    # Wrap conv_id in a struct to make it a null-safe join key.
    df = _with_parts(
        turns.select(struct("conv_id").alias("conversation"), turn.alias("entry")),
        turns_per_example,
    )
    sorted_turns = sort_array(collect_list("entry")).alias("turns")
    examples = df.groupBy(
        col("conversation.conv_id").alias("conv_id"), "part", "is_whole"
    ).agg(sorted_turns)
    examples = with_column_no_pushdown(
        examples, "bounds", _message_bounds(col("turns"))
    )
    messages = _merge_turns(col("turns"), col("bounds"))
    segments = flatten(
        transform(
            messages, lambda message: _message_segments(message, learn_end_marker)
        )
    )
    return with_column_no_pushdown(examples, "pieces", segments).select(
        "conv_id",
        "part",
        "is_whole",
        (size("bounds") - 1).cast("bigint").alias("n_messages"),
        concat_ws("", lit(_BEGIN), "pieces.text").alias("formatted"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example back into its array of (role, text) turns."""
    closer_pattern = "|".join(map(re.escape, [*_CLOSERS.values(), _OTHER_CLOSER]))
    messages = array_remove(
        split(substr(formatted, lit(len(_BEGIN) + 1)), closer_pattern), ""
    )

    def parse_message(message: Column) -> Column:
        opener_length = instr(message, "]")
        opener = left(message, opener_length)
        content = substr(message, opener_length + 1)
        custom_role = _unescape(substring_index(content, _SAYS, 1))
        role = coalesce(
            _lookup({marker: role for role, marker in _OPENERS.items()}, opener),
            custom_role,
        )
        texts = split(substring_index(content, _SAYS, -1), re.escape(_MORE))
        return zip_with(
            array_repeat(role, size(texts)),
            texts,
            lambda turn_role, text: struct(
                turn_role.alias("role"), _unescape(text).alias("text")
            ),
        )

    return flatten(transform(messages, parse_message))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: _unescape(substr(formatted, span["start"] + 1, span["length"])),
    )


def _with_parts(df: DataFrame, turns_per_example: int) -> DataFrame:
    """Add `part` and `is_whole` columns, splitting long conversations into parts.

    Long conversations are range-partitioned to distribute the sort. A turn's position is its index within its
    partition plus the number of that conversation's turns in all earlier partitions.
    """
    turn_counts = df.groupBy("conversation").count()
    long_convs = materialize_if_small(
        turn_counts.filter(col("count") > turns_per_example).select("conversation")
    )
    single_part_cols = {"part": lit(0).cast("bigint"), "is_whole": lit(True)}
    if long_convs.rows.isEmpty():
        return df.withColumns(single_part_cols)
    numbered_df = number_duplicates(
        df.join(long_convs.join_side(), "conversation", "semi")
    )
    partitioned_df = numbered_df.repartitionByRange(*numbered_df.columns).withColumn(
        "range", spark_partition_id()
    )
    checkpointed_df = Run.scratch(df.sparkSession, "conversations").table(
        "long", lambda: partitioned_df
    )
    offset = F.sum("count").over(
        Window.partitionBy("conversation").orderBy("range")
    ) - col("count")
    offsets_df = (
        checkpointed_df.groupBy("conversation", "range")
        .count()
        .withColumn("earlier", offset)
    )
    local_index = (
        row_number().over(Window.partitionBy("conversation", "range").orderBy("entry"))
        - 1
    )
    part = floor((col("earlier") + col("within")) / turns_per_example).alias("part")
    long_df = checkpointed_df.withColumn("within", local_index).join(
        offsets_df, ["conversation", "range"]
    )
    short_df = df.join(long_convs.join_side(), "conversation", "anti").withColumns(
        single_part_cols
    )
    return short_df.unionByName(
        long_df.select(*df.columns, part, lit(False).alias("is_whole"))
    )


def _escape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[]){_CONTROL_SUFFIX_LOOKAHEAD}", r"$1\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])\\{_CONTROL_SUFFIX_LOOKAHEAD}", "$1")


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    return coalesce(
        *(when(key == map_key, value) for map_key, value in mapping.items())
    )


def _message_bounds(turns: Column) -> Column:
    """Return the start offset of each same-role run in the sorted turns, followed by the final end offset."""

    def update_bounds(bounds: Column, index: Column) -> Column:
        same_role = turns[index - 1]["role"] == get(turns, index)["role"]
        return when(same_role, bounds).otherwise(concat(bounds, array(index)))

    return aggregate(sequence(lit(1), size(turns)), array(lit(0)), update_bounds)


def _merge_turns(turns: Column, bounds: Column) -> Column:
    def build_message(end: Column, index: Column) -> Column:
        message_turns = F.slice(turns, bounds[index] + 1, end - bounds[index])
        return struct(
            turns[end - 1]["role"].alias("role"), message_turns["text"].alias("texts")
        )

    return transform(F.slice(bounds, 2, size(bounds) - 1), build_message)


def _message_segments(msg: Column, learn_end_marker: bool) -> Column:
    """Render a message as marker and escaped text segments, each flagged for inclusion in the loss."""

    def segment(text: Column, in_loss: Column | bool) -> Column:
        return struct(text.alias("text"), lit(in_loss).alias("learned"))

    role = msg["role"]
    in_loss = role == _TARGET_ROLE
    opener = coalesce(
        _lookup(_OPENERS, role), concat(lit(_OTHER_OPENER), _escape(role), lit(_SAYS))
    )
    closer = coalesce(_lookup(_CLOSERS, role), lit(_OTHER_CLOSER))

    def render(text: Column, index: Column) -> Column:
        return array(
            segment(when(index == 0, opener).otherwise(_MORE), False),
            segment(_escape(text), in_loss),
        )

    return array_append(
        flatten(transform(msg["texts"], render)),
        segment(closer, in_loss & learn_end_marker),
    )


def _loss_spans(segments: Column) -> Column:
    def merge(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = struct(acc["offset"].alias("start"), length.alias("length"))
        spans = when(segment["learned"], concat(acc["spans"], array(span))).otherwise(
            acc["spans"]
        )
        return struct((acc["offset"] + length).alias("offset"), spans.alias("spans"))

    no_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(
        segments,
        struct(lit(len(_BEGIN)).alias("offset"), no_spans.alias("spans")),
        merge,
    )["spans"]
