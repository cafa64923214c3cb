"""Conversations as training windows within a token budget, with built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulecast.functions.arrays import let
from joulecast.llm.chat_template import ChatTemplate
from joulecast.llm.documents import clean_text_column
from joulecast.llm.tasks import materialize_step
from joulecast.operators.rows import evaluate_once, join_dimension, add_row_number

SYSTEM_ROLE = "system"
TARGET_ROLE = "assistant"
_TURN_OVERHEAD_TOKENS = 4
# Byte-level BPE averages about 2.5 on unfamiliar words; less leaves room for denser turns.
_BYTES_PER_TOKEN = 2


@dataclass(frozen=True)
class WindowBudget:
    """The size of a window, and how much of it may repeat earlier turns as context.

    A new window also starts after every ``section_turns`` turns. That lets a very long
    conversation be cut in many tasks at once.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256

    def __post_init__(self) -> None:
        if self.max_tokens < 1 or not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "A window needs tokens, and a section more turns than its history."
            )


def estimate_tokens(text: Column) -> Column:
    """A turn's cost where no count is given: a token per two bytes, and four for its marks."""
    return F.ceil(F.octet_length(text) / _BYTES_PER_TOKEN) + _TURN_OVERHEAD_TOKENS


def _prefix_sums(values: Column) -> Column:
    """0, and the sum after each value."""

    def extended(sums: Column, value: Column) -> Column:
        return F.array_append(sums, F.element_at(sums, -1) + value)

    return F.aggregate(values, F.array(F.lit(0)).cast("array<long>"), extended)


def _collect_sorted_turns(*order: Column | str) -> Column:
    """Aggregate turns to an array that is sorted by ``order`` and then by their content."""
    content = F.struct("role", "text", "tokens").alias("content")
    return F.sort_array(F.collect_list(F.struct(*order, content)))["content"]


def _build_short_sections(turns: DataFrame) -> DataFrame:
    """Each conversation as one section."""
    grouped = turns.groupBy("conv").agg(
        _collect_sorted_turns(F.isnull("turn"), "turn").alias("turns")
    )
    return grouped.withColumns(
        {
            "opening": F.col("turns")[0],
            "first_position": F.lit(0).cast("long"),
            "n_carried": F.lit(0),
        }
    )


def _build_long_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Bounded sections that each carry the opening turn and the last turns of the one before."""
    numbered = add_row_number(
        turns, ["conv"], ["turn", "role", "text", "tokens"], "number"
    )
    position = F.col("number") - 1
    own, also = (
        F.floor((position + n) / budget.section_turns)
        for n in (0, budget.history_turns)
    )
    sections = numbered.withColumn("section", F.explode(F.sequence(own, also)))
    sections = sections.groupBy("conv", "section").agg(
        _collect_sorted_turns("number").alias("turns"),
        F.min(position).alias("first_position"),
        F.count_if(own < F.col("section")).cast("int").alias("n_carried"),
    )
    opening = F.struct("role", "text", "tokens").alias("opening")
    openings = materialize_step(numbered.filter(position == 0).select("conv", opening))
    has_new_turns = F.size("turns") > F.col("n_carried")
    return join_dimension(sections.filter(has_new_turns), openings, ["conv"]).drop(
        "section"
    )


def _build_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    sizes = turns.groupBy("conv").count()
    long = materialize_step(sizes.filter(F.col("count") > budget.section_turns))
    if long.isEmpty():
        return _build_short_sections(turns)
    short = _build_short_sections(turns.join(long, "conv", "anti"))
    return short.unionByName(
        _build_long_sections(turns.join(long, "conv", "semi"), budget)
    )


def _windows(sums: Column, budget: WindowBudget) -> Column:
    """A section's windows, chosen greedily from the prefix ``sums`` of its turns' tokens."""
    turns = F.col("turns")
    opening = F.col("opening")
    position = F.col("first_position")
    has_system = opening["role"] == SYSTEM_ROLE
    earliest_history = (has_system & (position == 0)).cast("int")

    def starting_at(first: Column) -> Column:
        repeats_system = has_system & (position + first > 0)
        room = budget.max_tokens - F.when(repeats_system, opening["tokens"]).otherwise(
            0
        )
        furthest = F.least(
            F.greatest(first - budget.history_turns, earliest_history), first
        )
        fitting = F.filter(
            F.sequence(furthest, first),
            lambda start: (
                (sums[first] - sums[start] <= budget.history_tokens)
                & (sums[first + 1] - sums[start] <= room)
            ),
        )
        return F.struct(
            F.coalesce(F.array_min(fitting), first).alias("start"),
            first.alias("first"),
            (first + 1).alias("end"),
            room.alias("room"),
            repeats_system.cast("int").alias("n_system"),
        )

    def placed(spans: Column, turn: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        fits = sums[turn + 1] - sums[last["start"]] <= last["room"]
        earlier = F.slice(spans, 1, F.size(spans) - 1)
        longer = F.array_append(earlier, last.withField("end", turn + 1))
        return F.when(fits, longer).otherwise(F.array_append(spans, starting_at(turn)))

    def filled(span: Column) -> Column:
        start, first, end, n_system = (
            span[name] for name in ("start", "first", "end", "n_system")
        )
        shown = F.concat(
            F.array_repeat(opening, n_system), F.slice(turns, start + 1, end - start)
        )
        return F.struct(
            (position + first).alias("first_turn"),
            (n_system + first - start).alias("n_repeated"),
            (budget.max_tokens - span["room"] + sums[end] - sums[start]).alias(
                "n_tokens"
            ),
            shown.alias("turns"),
        )

    span = "struct<start: int, first: int, end: int, room: long, n_system: int>"
    new_turns = F.sequence("n_carried", F.size(turns) - 1)
    return F.transform(
        F.aggregate(new_turns, F.array().cast(f"array<{span}>"), placed), filled
    )


def _render_windows(
    windows: DataFrame, template: ChatTemplate, learn_turn_end: bool
) -> DataFrame:
    def escaped(turn: Column, index: Column) -> Column:
        return F.struct(
            template.header(turn["role"]).alias("header"),
            template.escape(turn["text"]).alias("body"),
            ((turn["role"] == TARGET_ROLE) & (index >= F.col("n_repeated"))).alias(
                "is_target"
            ),
        )

    def written(part: Column) -> Column:
        return F.concat(part["header"], part["body"], F.lit(template.turn_end))

    def loss_spans(bounds: Column) -> Column:
        def span(part: Column, index: Column) -> Column:
            start = bounds[index] + F.length(part["header"])
            end = bounds[index + 1] - (0 if learn_turn_end else len(template.turn_end))
            return F.when(
                part["is_target"], F.struct(start.alias("start"), end.alias("end"))
            )

        return F.array_compact(F.transform("parts", span))

    lengths = F.transform("parts", lambda part: F.length(written(part)))
    return evaluate_once(windows, parts=F.transform("turns", escaped)).select(
        "conv.conv_id",
        "first_turn",
        "n_repeated",
        "n_tokens",
        F.array_join(F.transform("parts", written), "").alias("text"),
        let(_prefix_sums(lengths), loss_spans).alias("loss_spans"),
    )


def format_chats(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
    token_counts: str | None = None,
    learn_turn_end: bool = False,
) -> DataFrame:
    """Turn rows of (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    Every turn is new in exactly one window. A later window first repeats the conversation's
    opening system turn and as much history as fits. A row has ``conv_id``, ``first_turn`` (the
    position of its first new turn, from 0), ``n_repeated`` (the turns before that one),
    ``n_tokens``, the formatted ``text`` and ``loss_spans``: the character ranges [``start``,
    ``end``) of its new assistant texts, with their end marks if ``learn_turn_end``. Tokens come
    from the column ``token_counts`` or, where that is missing or null, from ``estimated_tokens``.

    A turn is never cut: one that cannot fit gets a window of its own, with ``n_tokens`` over the
    budget. Null texts and roles are empty, null turn numbers come last, and rows with a null
    ``conv_id`` are one conversation. Equal turn numbers are ordered by role and text, and repeated
    rows are all turns. Other columns are ignored, and an empty table gives no windows.
    """
    given = turns[token_counts].cast("long") if token_counts else F.lit(None)
    rows = turns.select(
        F.struct("conv_id").alias("conv"),
        "turn",
        clean_text_column("role").alias("role"),
        clean_text_column("text").alias("text"),
        F.coalesce(given, estimate_tokens(clean_text_column("text"))).alias("tokens"),
    )
    windows = let(
        _prefix_sums(F.col("turns.tokens")), lambda sums: _windows(sums, budget)
    )
    chosen = _build_sections(rows, budget).select("conv", F.inline(windows))
    return _render_windows(chosen, template, learn_turn_end)


def parse_chat_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add each window's ``new_turns`` and its ``loss_text``, both recovered from its ``text``."""

    def under_mask(span: Column) -> Column:
        start = span["start"] + 1
        length = span["end"] - span["start"]
        return template.unescape(
            F.substr("text", start.cast("int"), length.cast("int"))
        )

    turns = template.parse(F.col("text"))
    return windows.withColumns(
        {
            "new_turns": F.filter(turns, lambda _, index: index >= F.col("n_repeated")),
            "loss_text": F.array_join(F.transform("loss_spans", under_mask), ""),
        }
    )


def audit_chats(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of the turns and the loss text in its windows.

    Such a digest cannot be merged from parts. So unlike ``format_chats``, this holds all the text
    of a conversation in one row.
    """

    def spelled(turn: Column) -> Column:
        return F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))

    def digest(part: str) -> Column:
        return F.sha2(F.array_join(F.col("parts")[part], ""), 256)

    turns = F.array_join(F.transform("new_turns", spelled), "").alias("turns")
    conversations = (
        parse_chat_windows(windows, template)
        .groupBy("conv_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("first_turn", turns, "loss_text"))
            ).alias("parts"),
            F.sum(F.size("new_turns")).alias("n_turns"),
            F.sum(F.length("loss_text")).alias("loss_chars"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        digest("turns").alias("turns_sha256"),
        "loss_chars",
        digest("loss_text").alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
