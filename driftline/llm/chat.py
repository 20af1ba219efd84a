"""Format conversations for fine-tuning and parse them back, using only Spark expressions.

Consecutive turns with the same role are merged into one block, joined by a separator. Control strings in a text are
escaped with a backslash to prevent turn injection. Both steps are reversible, and all other text is unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import chain, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    get,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from driftline.functions.values import evaluate_once
from driftline.joins import lookup_join
from driftline.operators.ordered import balanced_range_buckets, with_running_totals
from driftline.sources.scratch import materialize, materialize_counting

PART_BYTES = 8 << 20

# Memory overhead per turn, excluding its role and text.
_BYTES_PER_TURN = 128
_FOLD_CHUNK_SIZE = 256
_SPANS_SCHEMA = "array<struct<start: int, end: int, start_byte: int, end_byte: int>>"


def _default_roles() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of a chat format.

    `roles` maps each role to its block opener and closer. For unlisted roles, `other` holds the strings
    before and after the role name, followed by the block closer.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_default_roles)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    separator: str = "[NEXT]"

    def __post_init__(self) -> None:
        if len(set(self.openers)) < len(self.openers) or not set(
            self.openers
        ).isdisjoint(self._other_controls):
            raise ValueError("a string that opens a block can have no second use")
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string has two or more characters and no backslash"
            )
        first_chars = {control[0] for control in self.controls}
        overlapping = any(
            first_chars.intersection(control[1:]) for control in self.controls
        )
        if overlapping or any(
            a.startswith(b) for a, b in permutations(self.controls, 2)
        ):
            raise ValueError("control strings must not be able to overlap")

    @property
    def openers(self) -> list[str]:
        return [*(opener for opener, _ in self.roles.values()), self.other[0]]

    @property
    def _other_controls(self) -> list[str]:
        return [
            self.begin,
            self.separator,
            *self.other[1:],
            *(closer for _, closer in self.roles.values()),
        ]

    @property
    def controls(self) -> list[str]:
        return sorted(set(chain(self.openers, self._other_controls)))

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each control string, including already escaped ones."""
        return regexp_replace(text, self._breakpoint(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._breakpoint(r"\\"), "$1")

    def _breakpoint(self, escape_pattern: str) -> str:
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self.controls})
        )
        return rf"([{first_chars}]){escape_pattern}(?=\\*+(?:{_build_alternation_pattern([control[1:] for control in self.controls])}))"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    loss_on_close: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `is_long`, `text` and `loss_spans`.

    Each conversation produces one row (part 0) unless it exceeds `part_bytes`. In that case it is flagged `is_long`
    and split at turn boundaries into parts of about that size, so no single task collects all of it. Part numbers
    increase, each part is formatted as a standalone conversation, and every turn appears intact in exactly one part.

    Loss spans cover each `loss_role` text in order, plus its block closer if `loss_on_close` is set.
    Offsets are zero-based and end-exclusive, in both code points and UTF-8 bytes.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Extra columns
    are ignored regardless of name, and empty input produces no rows.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    turn = struct(
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    group_keys = ["conv_id", "part", "is_long"]
    turns_with_parts = _assign_parts(
        turns.select("conv_id", turn.alias("turn")), part_bytes
    )
    parts = turns_with_parts.groupBy(*group_keys).agg(
        sort_array(collect_list("turn")).alias("turns")
    )

    def render_block(block: Column) -> Column:
        role = block["role"]
        is_loss_target = block["role"] == loss_role
        opener = concat(
            lit(template.other[0]), template.escape(role), lit(template.other[1])
        )
        closer = lit(template.other[2])
        for name, (role_opener, role_closer) in template.roles.items():
            opener = when(role == name, role_opener).otherwise(opener)
            closer = when(role == name, role_closer).otherwise(closer)
        turn_segments = transform(
            block["texts"],
            lambda text, i: array(
                _make_segment(
                    when(i == 0, opener).otherwise(template.separator), lit(False)
                ),
                _make_segment(template.escape(text), is_loss_target),
            ),
        )
        return concat(
            flatten(turn_segments),
            array(_make_segment(closer, is_loss_target & lit(loss_on_close))),
        )

    begin = array(_make_segment(lit(template.begin), lit(False)))
    segments = concat(
        begin, flatten(transform(_merge_consecutive_turns(col("turns")), render_block))
    )
    return parts.select(*group_keys, segments.alias("segments")).select(
        *group_keys,
        array_join("segments.text", "").alias("text"),
        _compute_loss_spans(col("segments")).alias("loss_spans"),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted `text` into the `role` and `text` of each original turn, splitting merged turns."""

    def split_block(
        role: Column, block: Column, prefix_length: Column, closer: str
    ) -> Column:
        body = block.substr(
            prefix_length + 1, length(block) - prefix_length - len(closer)
        )
        return transform(
            split(body, re.escape(template.separator)),
            lambda turn_text: struct(
                role.alias("role"), template.unescape(turn_text).alias("text")
            ),
        )

    def parse_block(block: Column) -> Column:
        role_prefix, role_suffix, default_closer = template.other
        header = substring_index(block, role_suffix, 1)
        role = template.unescape(substr(header, lit(len(role_prefix) + 1)))
        turns = split_block(
            role, block, length(header) + len(role_suffix), default_closer
        )
        for name, (opener, closer) in template.roles.items():
            role_turns = split_block(lit(name), block, lit(len(opener)), closer)
            turns = when(block.startswith(opener), role_turns).otherwise(turns)
        return turns

    blocks = F.filter(
        split(text, f"(?={_build_alternation_pattern(template.openers)})"),
        lambda _, i: i > 0,
    )
    return flatten(transform(blocks, parse_block))


def extract_loss_texts(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped substring of formatted `text` for each span."""

    def extract_span(utf8: Column, span: Column) -> Column:
        span_bytes = utf8.substr(
            span["start_byte"] + 1, span["end_byte"] - span["start_byte"]
        )
        return template.unescape(span_bytes.cast("string"))

    return evaluate_once(
        text.cast("binary"),
        lambda utf8: transform(spans, lambda span: extract_span(utf8, span)),
    )


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add `part` and `is_long`, splitting long conversations by a distributed running total of turn sizes."""
    sized_turns = turns.withColumn(
        "bytes", octet_length("turn.role") + octet_length("turn.text") + _BYTES_PER_TURN
    )
    conv_sizes = sized_turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum("bytes").alias("bytes")
    )
    long_ids, n_long = materialize_counting(
        conv_sizes.filter(col("bytes") > part_bytes).drop("bytes"), lit(True)
    )
    single_part_columns = {"part": lit(0).cast("bigint"), "is_long": lit(False)}
    if not n_long:
        return turns.withColumns(single_part_columns)

    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    # Bucket boundaries are collected to the driver, so keep only enough text to distribute turns with tied numbers.
    range_key = col("turn").withField("text", left("turn.text", lit(32)))
    long_turns = materialize(
        lookup_join(sized_turns, long_ids, join_condition, "semi")
    ).withColumn("place", range_key)
    running_totals = with_running_totals(
        long_turns,
        ["conv_id"],
        "turn",
        balanced_range_buckets(long_turns, ["conv_id", "place"]),
        ["bytes"],
    )
    part = floor((col("bytes_so_far") - col("bytes")) / part_bytes)
    multipart_turns = running_totals.select(
        *turns.columns, part.alias("part"), lit(True).alias("is_long")
    )
    return (
        lookup_join(turns, long_ids, join_condition, "anti")
        .withColumns(single_part_columns)
        .unionByName(multipart_turns)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Return `role` and `texts` for each run of same-role turns. The fold tracks start indices to avoid copying text."""

    def accumulate_starts(acc: Column, turn: Column) -> Column:
        position = acc["n_seen"] + 1
        starts = when(acc["role"] == turn["role"], acc["found"]).otherwise(
            concat(acc["found"], array(position))
        )
        return struct(
            position.alias("n_seen"), turn["role"].alias("role"), starts.alias("found")
        )

    def build_blocks(starts: Column) -> Column:
        def build_block(start: Column, i: Column) -> Column:
            run = F.slice(
                turns, start, coalesce(get(starts, i + 1), size(turns) + 1) - start
            )
            return struct(
                element_at(turns, start)["role"].alias("role"),
                run["text"].alias("texts"),
            )

        return transform(starts, build_block)

    initial = struct(lit(0), lit(None), array()).cast(
        "struct<n_seen: int, role: string, found: array<int>>"
    )
    return evaluate_once(
        _fold_in_chunks(turns, initial, accumulate_starts), build_blocks
    )


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc["end"] + length(segment["text"])
        end_byte = acc["end_byte"] + octet_length(segment["text"])
        span = array(struct(acc["end"], end, acc["end_byte"], end_byte)).cast(
            _SPANS_SCHEMA
        )
        spans = when(segment["is_learned"], concat(acc["found"], span)).otherwise(
            acc["found"]
        )
        return struct(
            end.alias("end"), end_byte.alias("end_byte"), spans.alias("found")
        )

    initial = struct(lit(0), lit(0), array()).cast(
        f"struct<end: int, end_byte: int, found: {_SPANS_SCHEMA}>"
    )
    return _fold_in_chunks(segments, initial, accumulate_spans)


def _fold_in_chunks(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Aggregate `items` and return the accumulator's `found` array.

    Appending copies the array, so results are accumulated per chunk and then concatenated with earlier ones.
    """

    def fold_chunk(acc: Column, chunk_start: Column) -> Column:
        def prepend_previous(chunk_acc: Column) -> Column:
            return chunk_acc.withField(
                "found", concat(acc["found"], chunk_acc["found"])
            )

        return aggregate(
            F.slice(items, chunk_start, _FOLD_CHUNK_SIZE),
            acc.withField("found", initial["found"]),
            merge,
            prepend_previous,
        )

    return aggregate(
        sequence(lit(1), size(items), lit(_FOLD_CHUNK_SIZE)), initial, fold_chunk
    )["found"]


def _make_segment(text: Column, is_loss_target: Column) -> Column:
    return struct(text.alias("text"), is_loss_target.alias("is_learned"))


def _build_alternation_pattern(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))
