"""Convert chat logs into training text using only DataFrame operations.

A service that logs every request stores a conversation once per exchange, each time with its
full history. Training on all these snapshots would duplicate the early turns many times. This module
computes a rolling hash for every conversation prefix, removes conversations that are a prefix of a
longer one with an anti join, and renders the rest.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.ordered import (
    OrderedGroups,
    max_before,
    sum_before,
    sum_of_group,
)
from waybill.session import materialize

UNKNOWN_ROLE = "unknown"

_MAX_LONG = 2**63 - 1
# Each turn's digest is split into two 60-bit lanes. The rolling hash is a running sum per lane.
_LANES, _LANE_DIGITS = ("high", "low"), 15
_TURN_COLUMNS = ["conv_id", "turn", *_LANES]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `separator`, text and `closing`. Defaults to ChatML.

    The text and closing of `trained_role` turns are the training targets. A conversation longer than
    `turns_per_part` turns is split into parts of about that size, always less than twice that size.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    turns_per_part: int = 1_000


def _clean_turns(turns_df: DataFrame) -> DataFrame:
    """Drop rows with a null `conv_id`, fill other nulls with defaults, and add each turn's two digest lanes."""
    filled_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_LONG)).alias("turn"),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    hashed_df = filled_df.withColumn(
        "digest", F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    )
    lane_columns = {
        lane: F.conv(
            F.substring("digest", index * _LANE_DIGITS + 1, _LANE_DIGITS), 16, 10
        ).cast("long")
        for index, lane in enumerate(_LANES)
    }
    return hashed_df.withColumns(lane_columns).drop("digest")


def _compute_prefix_hashes(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Materialize the exclusive (`before`) and inclusive (`through`) prefix hash of each distinct turn.

    The hash is a running sum of terms derived from each turn's position and content, so a very long
    conversation can be summed in slices. The position also determines the turn's `part`, except that
    an answer stays in the same part as its prompt. No text is shuffled.
    """
    digests_df = materialize(
        turns_df.select(
            *_TURN_COLUMNS, (F.col("role") == template.trained_role).alias("is_answer")
        ).distinct()
    )
    hash_terms = {
        lane: F.xxhash64("position", lane).cast("decimal(20,0)") for lane in _LANES
    }
    prompt_position = F.when(~F.col("is_answer"), F.col("position"))
    prefix_sums_df = OrderedGroups.of(
        digests_df, ["conv_id"], ["turn", *_LANES]
    ).running(
        digests_df,
        {"position": sum_before(F.lit(1)), "n_turns": sum_of_group(F.lit(1))},
        {f"{lane}_sum": sum_before(term) for lane, term in hash_terms.items()}
        | {"asked_at": max_before(prompt_position)},
    )
    anchor_position = F.greatest(
        F.coalesce(prompt_position, "asked_at", F.lit(0)),
        F.col("position") - template.turns_per_part + 1,
    )
    exclusive_sums = [F.col(f"{lane}_sum") for lane in _LANES]
    inclusive_sums = [F.col(f"{lane}_sum") + term for lane, term in hash_terms.items()]
    return materialize(
        prefix_sums_df.select(
            *_TURN_COLUMNS,
            F.floor(anchor_position / template.turns_per_part).alias("part"),
            (F.col("position") + 1 == F.col("n_turns")).alias("is_last"),
            F.concat_ws(":", "position", *exclusive_sums).alias("before"),
            F.concat_ws(":", F.col("position") + 1, *inclusive_sums).alias("through"),
        )
    )


def _find_maximal_conversations(hashes_df: DataFrame) -> DataFrame:
    """Return `conv_id` and each `part` of conversations that no other extends. Among duplicates, keep the lowest id."""
    deduplicated_df = (
        hashes_df.filter(F.col("is_last"))
        .groupBy("through")
        .agg(F.min("conv_id").alias("conv_id"))
    )
    prefixes_df = hashes_df.select(F.col("before").alias("through")).distinct()
    maximal_df = deduplicated_df.join(prefixes_df, "through", "left_anti").select(
        "conv_id"
    )
    return (
        hashes_df.select("conv_id", "part")
        .distinct()
        .join(maximal_df, "conv_id", "left_semi")
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the maximal conversations in `turns_df` (integer `conv_id` and `turn`, `role`, `text`).

    A conversation is dropped if its sequence of roles and texts is a prefix of a longer one or
    duplicates one with a lower id. Turn numbers are only used for ordering. Returns `conv_id`, `part`
    (0 unless the conversation is very long), `n_turns`, the rendered `text`, and `trained_spans`:
    the zero-based `start` and `end` character offsets of each span that the loss should cover.

    Rows with a null `conv_id` are dropped. A null role becomes `unknown`, a null text becomes
    empty, and texts are never truncated. Null turn numbers sort last. Duplicate rows count once,
    and different turns with the same number are ordered by digest. Other columns are ignored,
    and empty input returns no rows.
    """
    turns_df = _clean_turns(turns_df)
    hashes_df = _compute_prefix_hashes(turns_df, template)
    overflow_turns_df = materialize(
        hashes_df.filter(F.col("part") > 0).select(*_TURN_COLUMNS, "part")
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", *_LANES, "role", "text"))
    ).alias("turns")
    if overflow_turns_df.isEmpty():
        # A constant grouping key would make Spark reshuffle the grouped texts for the join.
        maximal_df = (
            turns_df.groupBy("conv_id")
            .agg(sorted_turns)
            .join(_find_maximal_conversations(hashes_df), "conv_id")
        )
    else:
        parts_df = (
            turns_df.join(overflow_turns_df, _TURN_COLUMNS, "left")
            .fillna(0, "part")
            .groupBy("conv_id", "part")
            .agg(sorted_turns)
        )
        maximal_df = parts_df.join(
            _find_maximal_conversations(hashes_df), ["conv_id", "part"], "left_semi"
        )

    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.opening), turn["role"], F.lit(template.separator)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.closing))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(render_header(turn))
        end = start + F.length(render_body(turn))
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    return maximal_df.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(
            F.transform(
                "turns", lambda turn: F.concat(render_header(turn), render_body(turn))
            ),
            "",
        ).alias("text"),
        F.aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every maximal conversation as ChatML, with its training spans as `start-end,...` and their total length."""
    rendered_df = format_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )
    span_lengths = F.transform(
        "trained_spans", lambda span: span["end"] - span["start"]
    )
    trained_chars = F.aggregate(
        span_lengths, F.lit(0).cast("long"), lambda total, length: total + length
    )
    formatted_spans = F.transform(
        "trained_spans", lambda span: F.concat_ws("-", span["start"], span["end"])
    )
    return rendered_df.withColumns(
        {
            "trained_chars": trained_chars,
            "trained_spans": F.array_join(formatted_spans, ","),
        }
    )
