"""Format conversations as training windows within a token budget, using only DataFrame functions.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Text is escaped by inserting a backslash after every ``<`` that precedes ``|`` or a backslash, so
it can never contain a special token. Roles are URL-encoded.

Prefix sums of the token counts split a conversation into spans of whole turns. A window contains
the conversation's opening system turn, as many immediately preceding turns as fit, and the span.
The loss mask covers only the span's assistant texts, so each is a training target exactly once.

Conversations can be arbitrarily long. Prefix sums are computed per block of turns, and windows are
built per segment (a multiple of the token budget), so no task needs a whole conversation.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.llm.tables import null_to_empty
from wickwork.operators.rows import evaluate_once, union_by_name

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURN_OVERHEAD_TOKENS = 5


@dataclass(frozen=True)
class TokenBudget:
    """Token limits per window: ``tokens`` in total, of which ``history`` may repeat earlier turns.

    ``block_turns`` only affects performance. A new window is forced at each segment boundary,
    every ``segment_budgets * tokens`` tokens.
    """

    tokens: int = 2048
    history: int = 512
    block_turns: int = 256
    segment_budgets: int = 16

    def __post_init__(self):
        if (
            not 0 <= self.history < self.tokens
            or min(self.block_turns, self.segment_budgets) < 1
        ):
            raise ValueError(
                "history must be less than the budget, and all sizes positive"
            )


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per three bytes, which is conservative for common subword tokenizers."""
    return F.ceil(F.octet_length(text) / 3)


def escape(text: Column) -> Column:
    backslash_escaped = F.replace(text, F.lit("<\\"), F.lit("<\\\\"))
    return F.replace(backslash_escaped, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def format_windows(
    turns_df: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokens_column: str | None = None,
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to one row per training window.

    Output columns:

    - ``conv_id``: the conversation ID.
    - ``first_token``: the span's token offset in the conversation, which orders its windows.
    - ``is_last``: whether this is the conversation's last window.
    - ``text``: the rendered turns.
    - ``n_repeated``: the number of leading turns repeated from an earlier window.
    - ``loss_spans``: the zero-based ``(start, length)`` of each target, in characters.
    - ``n_tokens``: the window's token count.
    - ``over_budget``: true only if a single turn plus the system turn exceeds the budget. Turns
      are never truncated or dropped.

    ``tokens_column`` optionally names a column of exact token counts; missing counts are estimated.
    Null texts and roles are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are separate turns. Rows with a null ``conv_id`` form a single
    conversation.
    """
    text = escape(null_to_empty())
    exact_count = F.col(tokens_column) if tokens_column else F.lit(None)
    size = (
        F.greatest(F.coalesce(exact_count, estimate_tokens(text)), F.lit(0))
        + TURN_OVERHEAD_TOKENS
    )
    turn_number = F.col("turn").cast("long")
    prepared_df = turns_df.select(
        "conv_id",
        F.coalesce(_int_div(turn_number, budget.block_turns), F.lit(2**63 - 1)).alias(
            "block"
        ),
        turn_number.alias("turn"),
        null_to_empty("role").alias("role"),
        text.alias("text"),
        size.cast("long").alias("size"),
    )
    segments_df = _group_into_segments(_with_prefix_sums(prepared_df), budget)
    spans_df = segments_df.withColumn("span", F.explode(_spans(budget)))
    windows_df = evaluate_once(spans_df, "members", _select_window_turns(budget))
    n_tokens = _array_sum(F.col("members"), lambda turn: turn.end - turn.start)
    return windows_df.select(
        "conv_id",
        F.col("span.start").alias("first_token"),
        (F.col("span.end") == F.col("total")).alias("is_last"),
        F.array_join(F.transform("members", _render_turn), "").alias("text"),
        F.size(F.filter("members", lambda turn: ~_is_new_turn(turn))).alias(
            "n_repeated"
        ),
        _loss_spans().alias("loss_spans"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into its original ``(role, text)`` turns."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(turn, "\n", 2)
        role = F.url_decode(F.substr(parts[0], F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_masked_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(text, span.start + 1, span["length"])),
    )


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add each turn's ``end`` token offset and its conversation's ``total`` and ``system`` turn."""
    system = F.when(F.col("role") == "system", F.struct("text", "size"))
    blocks_df = df.groupBy("conv_id", "block").agg(
        F.sum("size").alias("size"),
        F.min(F.struct("turn", "role", system.alias("system"))).alias("opener"),
    )
    running_window = Window.partitionBy("conv_id").orderBy("block")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_tokens = F.sum("size").over(full_window)
    join_key = F.struct("conv_id", "block").alias("key")
    offsets_df = blocks_df.select(
        join_key,
        (F.sum("size").over(running_window) - F.col("size")).alias("offset"),
        F.first("opener.system").over(running_window).alias("system"),
        total_tokens.alias("total"),
        (total_tokens == F.col("size")).alias("in_one_block"),
    )
    block_window = Window.partitionBy("key").orderBy("turn", "role", "text", "size")
    prefix_sum = F.sum("size").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.select(join_key, "*")
        .join(offsets_df, "key")
        .withColumn("end", prefix_sum + F.col("offset"))
    )


def _group_into_segments(turns_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Collect the turns that start in each segment, plus earlier turns it may use as history."""
    segment_size = budget.tokens * budget.segment_budgets
    start = F.col("end") - F.col("size")
    segment_ids = F.sequence(
        _int_div(start, segment_size), _int_div(start + budget.history, segment_size)
    )
    turn = _make_turn_struct(start, F.col("end"), F.col("role"), F.col("text"))
    exploded_df = turns_df.withColumn("segment", F.explode(segment_ids))
    # Rows are already partitioned by key, so grouping single-block conversations needs no shuffle.
    segments_df = union_by_name(
        grouped.agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.first("system").alias("system"),
            F.first("total").alias("total"),
        )
        for grouped in (
            exploded_df.filter("in_one_block").groupBy("key", "conv_id", "segment"),
            exploded_df.filter("NOT in_one_block").groupBy("conv_id", "segment"),
        )
    )
    system = F.col("system")
    system_turn = _make_turn_struct(
        F.lit(0).cast("long"), system["size"], F.lit("system"), system.text
    )
    return segments_df.select(
        "conv_id",
        "turns",
        "total",
        (F.col("segment") * segment_size).alias("segment_start"),
        F.when(system.isNotNull(), system_turn).alias("system"),
        F.coalesce(system["size"], F.lit(0)).alias("reserved"),
    )


def _spans(budget: TokenBudget) -> Column:
    """Greedily pack a segment's turns into spans, leaving room for the system turn and history."""
    segment_turns = F.filter("turns", lambda turn: turn.start >= F.col("segment_start"))

    def add_turn(spans: Column, turn: Column) -> Column:
        last_span = F.try_element_at(spans, F.lit(-1))
        capacity = F.when(last_span.start == 0, budget.tokens).otherwise(
            budget.tokens - budget.history - F.col("reserved")
        )
        can_extend = (turn.end - last_span.start <= capacity) | (
            last_span.end == F.col("reserved")
        )
        closed_spans = F.when(
            can_extend, F.slice(spans, 1, F.size(spans) - 1)
        ).otherwise(spans)
        start = F.when(can_extend, last_span.start).otherwise(turn.start)
        return F.concat(
            closed_spans, F.array(F.struct(start.alias("start"), turn.end.alias("end")))
        )

    return F.aggregate(
        segment_turns, F.array().cast("array<struct<start: long, end: long>>"), add_turn
    )


def _select_window_turns(budget: TokenBudget) -> Column:
    """Select a window's turns: the system turn, the history that fits, and the span."""
    span, reserved = F.col("span"), F.col("reserved")
    history_start = F.greatest(
        span.start - budget.history, span.end - budget.tokens + reserved
    )
    window_start = F.greatest(F.least(history_start, span.start), reserved)
    turns = F.filter(
        "turns", lambda turn: (turn.start >= window_start) & (turn.end <= span.end)
    )
    return F.concat(F.array_compact(F.array("system")), turns)


def _loss_spans() -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.offset + F.length(_render_turn_header(turn))
        length = F.length(turn.text)
        target = F.array(F.struct(start.alias("start"), length.alias("length")))
        is_target = _is_new_turn(turn) & (turn.role == "assistant")
        return F.struct(
            (start + length + len(TURN_END)).alias("offset"),
            F.when(is_target, F.concat(acc.spans, target))
            .otherwise(acc.spans)
            .alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_acc = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    return F.aggregate("members", initial_acc, add_turn).spans


def _make_turn_struct(start: Column, end: Column, role: Column, text: Column) -> Column:
    return F.struct(
        start.alias("start"), end.alias("end"), role.alias("role"), text.alias("text")
    )


def _is_new_turn(turn: Column) -> Column:
    return turn.start >= F.col("span.start")


def _render_turn_header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(turn.role), F.lit("\n"))


def _render_turn(turn: Column) -> Column:
    return F.concat(_render_turn_header(turn), turn.text, F.lit(TURN_END))


def _array_sum(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        items, F.lit(0).cast("long"), lambda acc, item: acc + value_fn(item)
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
