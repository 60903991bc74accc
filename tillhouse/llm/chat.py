"""Format conversations for training using a black-box chat template.

A template is any function from a list of `{"role", "content"}` messages to text. Nothing is assumed about its markup.
Turn boundaries are found by rendering each prefix of a conversation and comparing it with the previous rendering.
Content offsets are found by rendering again with a marker in place of the turn's content. If a rendering does not start
with the previous one, the template has rewritten history, e.g. by dropping earlier reasoning or moving an end marker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import batched, chain, groupby
from os.path import commonprefix
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tillhouse.llm.texts import sanitize_text
from tillhouse.operators.numbering import number_in_groups
from tillhouse.operators.projection import with_columns
from tillhouse.operators.skew import HotKeys, find_hot_keys, split_by_hot_keys

Message = dict[str, str]
Template = Callable[[Sequence[Message]], str]

_SEGMENT_SCHEMA = (
    "first_turn long, is_last boolean, rewrites_history boolean, text string, turns array<struct<"
    "role: string, start: long, end: long, content_start: long, content_end: long, in_loss: boolean>>"
)
# A private-use character, which no template should trim, escape or emit itself.
_MARKER = chr(0xE000)
_TURN_ORDER = ("turn IS NULL", "turn", "role", "content")
_CONTEXT_TURNS = 2
_SEGMENTS_PER_BATCH = 256


def escape(text: str) -> str:
    """Reversibly escape control tokens by inserting an extra backslash between `<` and `|`."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render_chatml(messages: Sequence[Message]) -> str:
    """Render messages as ChatML, escaping content and percent-encoding roles to prevent turn injection."""
    return "".join(
        f"<|im_start|>{quote(turn['role'])}\n{escape(turn['content'])}<|im_end|>\n"
        for turn in messages
    )


def parse_chatml(text: str) -> list[Message]:
    """Parse the output of `render_chatml` back into messages."""
    turns = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    return [
        {"role": unquote(role), "content": unescape(content)} for role, content in turns
    ]


def _content_span(
    template: Template, messages: Sequence[Message], rendered: str
) -> tuple[int, int]:
    """Return the last message's content span in `rendered`, or an empty span at the end if the template omits it."""
    prefix, marker, suffix = template(
        [*messages[:-1], {**messages[-1], "content": _MARKER}]
    ).rpartition(_MARKER)
    if not marker:
        return len(rendered), len(rendered)
    start = len(
        prefix if rendered.startswith(prefix) else commonprefix([prefix, rendered])
    )
    suffix_len = len(
        suffix
        if rendered.endswith(suffix)
        else commonprefix([suffix[::-1], rendered[::-1]])
    )
    return start, max(start, len(rendered) - suffix_len)


def render_segments(
    template: Template,
    messages: Sequence[Message],
    context: int = 0,
    loss_roles: Collection[str] = ("assistant",),
) -> list[dict]:
    """Render messages into segments. The first `context` messages are only used as context for the template."""
    previous = template(messages[:context]) if context else ""
    context_len, segments = len(previous), []
    for count in range(context + 1, len(messages) + 1):
        rendered = template(messages[:count])
        rewrites_history = not rendered.startswith(previous)
        context_len = 0 if rewrites_history else context_len
        if rewrites_history or not segments:
            segments.append(
                {
                    "first_turn": count - 1,
                    "rewrites_history": rewrites_history,
                    "turns": [],
                }
            )
        content_start, content_end = _content_span(template, messages[:count], rendered)
        start = content_start if rewrites_history else len(previous)
        span = {
            "start": start,
            "end": len(rendered),
            "content_start": content_start,
            "content_end": content_end,
        }
        role = messages[count - 1]["role"]
        span = {name: max(offset, start) - context_len for name, offset in span.items()}
        segments[-1]["turns"].append(
            {"role": role, **span, "in_loss": role in loss_roles}
        )
        segments[-1]["text"], previous = rendered[context_len:], rendered
    return segments


def _partition_by_window(
    turns: DataFrame, hot_keys: HotKeys, window_turns: int
) -> DataFrame:
    """Number the turns and sort them into windows, each with its preceding context turns and one lookahead turn."""
    numbered = number_in_groups(
        turns, {"place": ["conv_id"]}, _TURN_ORDER, huge=bool(hot_keys)
    )
    windows = f"sequence(greatest(place - 1, 0) DIV {window_turns}, (place + {_CONTEXT_TURNS}) DIV {window_turns})"
    windowed = with_columns(numbered.drop("turn"), window=f"explode({windows})")
    if hot_keys:
        windowed = windowed.repartition("conv_id", "window")
    return windowed.sortWithinPartitions("conv_id", "window", "place")


def _partition_by_conversation(turns: DataFrame) -> DataFrame:
    """Number and sort the turns, keeping each conversation in a single partition."""
    numbered = number_in_groups(turns, {"place": ["conv_id"]}, _TURN_ORDER)
    return numbered.drop("turn").sortWithinPartitions("conv_id", "place")


def format_conversations(
    turns: DataFrame,
    template: Template = render_chatml,
    *,
    loss_roles: Collection[str] = ("assistant",),
    window_turns: int = 32,
    independent_turns: bool = False,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` into segments of formatted `text`.

    A segment's `turns` array holds each turn's span, its content span and whether the content is `in_loss`. Spans are
    end-exclusive code point offsets. Every turn is in exactly one segment. `first_turn` is the zero-based index of the
    segment's first turn, and `is_last` marks the final segment. Most conversations are one segment. A new one starts

    - after every `window_turns` turns. That segment's text continues the previous one's;
    - where the template rewrites history. That segment has `rewrites_history` set and its text is the whole new
      rendering, so that each turn is trained on in the context in which it would be generated.

    In general every full prefix is rendered, so one task holds a whole conversation and the cost is quadratic in the
    number of turns. Set `independent_turns` if the template renders a turn the same way regardless of its position;
    this is implied for `render_chatml`. The template then receives only a window and the two preceding turns, which
    produces the same text in bounded memory and distributes long conversations across tasks.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Turns are ordered by
    `turn`, nulls last, then by role and text; duplicate rows are kept as separate turns. Other columns are ignored,
    and empty input returns an empty result.
    """
    if window_turns < 1:
        raise ValueError("A window holds at least one turn.")
    turns = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("content"),
    )
    schema = StructType(
        [
            StructField("conv_id", turns.schema["conv_id"].dataType),
            *StructType.fromDDL(_SEGMENT_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    is_windowed = independent_turns or template is render_chatml

    def render_window(conv_id: object, window: int, rows: list[dict]) -> Iterator[dict]:
        start = rows[0]["place"]
        end = (window + 1) * window_turns
        messages = [
            {"role": row["role"], "content": row["content"]}
            for row in rows[: end - start]
        ]
        segments = render_segments(
            template, messages, window * window_turns - start, loss_roles
        )
        for segment in segments:
            is_last = segment is segments[-1] and len(messages) == len(rows)
            yield {
                **segment,
                "conv_id": conv_id,
                "first_turn": start + segment["first_turn"],
                "is_last": is_last,
            }

    def iter_segments(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, group_window), group in groupby(
            rows, lambda row: (row["conv_id"], row.get("window"))
        ):
            group_rows = list(group)
            for window in (
                [group_window]
                if is_windowed
                else range(group_rows[-1]["place"] // window_turns + 1)
            ):
                yield from render_window(conv_id, window, group_rows)

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for chunk in batched(iter_segments(rows), _SEGMENTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    def format_windowed(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        return _partition_by_window(df, hot_keys, window_turns).mapInArrow(
            render_partition, schema
        )

    if not is_windowed:
        return _partition_by_conversation(turns).mapInArrow(render_partition, schema)
    return split_by_hot_keys(
        turns, "conv_id", find_hot_keys(turns, "conv_id")["conv_id"], format_windowed
    )
