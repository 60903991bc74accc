"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

A mix is a sequence of slots, each holding one block of one source. Block j (zero-based) of a source with weight w is
released at slot floor(j / w) and due before slot ceil((j + 1) / w). Earliest-deadline-first scheduling of the released
blocks meets all deadlines, so after any number of slots every source is less than one block away from its exact share
(Baruah, Cohen, Plaxton and Varvel, "Proportionate Progress", 1996).

With integer weights (`parts`), the schedule repeats with a period equal to their sum. Only one period is computed, and
each row's slot is derived from it arithmetically. A long period is split into segments that are scheduled in parallel,
which produces an identical schedule.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    least,
    shiftrightunsigned,
    struct,
)

from tillhouse.llm.columns import row_hash
from tillhouse.operators.projection import with_columns
from tillhouse.operators.skew import get_shuffle_partitions
from tillhouse.runtime import materialize

SCHEDULE_COLUMNS = ("position", "slot", "block", "release", "deadline", "epoch")
_RANGES_PER_TASK = 16
# Maximum number of slots held in memory at once. Longer periods are split across tasks.
_BATCH_SLOTS = 1 << 16


@dataclass(frozen=True)
class Mixture:
    """Integer target weights per source: `Mixture({"web": 7, "books": 2}, others=1)` is 70%, 20% and 10%.

    `others` is the combined weight of all unlisted sources, including null. Sources with zero weight are excluded.
    """

    parts: Mapping[str, int]
    others: int = 0

    def __post_init__(self) -> None:
        if any(weight < 0 or weight != int(weight) for weight in self.streams):
            raise ValueError("Parts must be whole numbers from 0 up.")

    @property
    def streams(self) -> list[int]:
        """The weight of each stream: the named sources sorted by name, followed by `others`."""
        return [*(self.parts[name] for name in sorted(self.parts)), self.others]


def tempered_mixture(
    docs: DataFrame, exponent: float = 0.5, *, source_column: str = "source"
) -> Mixture:
    """Compute weights that downsample large sources without repeating any document.

    A source of up to the mean size is weighted by its document count. One with k times the mean gets k ** `exponent`
    times the mean. Each unit of weight is one document, and the null source's weight becomes `others`.
    """
    source_counts = docs.groupBy(
        col(source_column).cast("string").alias("source")
    ).count()
    mean_count = source_counts.agg(avg("count")).first()[0]
    if mean_count is None:
        return Mixture({})
    tempered_count = ceil(mean_count * F.pow(col("count") / mean_count, exponent))
    parts = dict(
        source_counts.select("source", least("count", tempered_count)).collect()
    )
    others = parts.pop(None, 0)
    return Mixture(parts, others)


def _block_deadline(block: int, weight: int, period: int) -> int:
    return -(-(block + 1) * period // weight)


def _count_released_before(parts: Sequence[int], slot: int) -> list[int]:
    period = sum(parts)
    return [-(-slot * weight // period) for weight in parts]


def _schedule_blocks(
    parts: Sequence[int], start_blocks: Sequence[int], slots: range
) -> Iterator[tuple[int, int, int]]:
    """Yield (stream, block, slot), resuming each stream at `start_blocks`. Slots with no released block are skipped."""
    period = sum(parts)
    pending = sorted(
        (start_blocks[i] * period // weight, i, start_blocks[i])
        for i, weight in enumerate(parts)
        if weight
    )
    released = []
    for slot in slots:
        while pending and pending[0][0] <= slot:
            _, stream, block = heapq.heappop(pending)
            heapq.heappush(
                released, (_block_deadline(block, parts[stream], period), stream, block)
            )
        if released:
            _, stream, block = heapq.heappop(released)
            yield stream, block, slot
            heapq.heappush(
                pending, ((block + 1) * period // parts[stream], stream, block + 1)
            )


def schedule_period(parts: Sequence[int]) -> list[tuple[int, int]]:
    """Return the (stream, block) for each slot of one period, earliest deadline first; ties go to the lower stream."""
    return [
        (stream, block)
        for stream, block, _ in _schedule_blocks(
            parts, [0] * len(parts), range(sum(parts))
        )
    ]


def _local_backlog(parts: Sequence[int], segment: range) -> np.ndarray:
    """Flag the streams with a released but unscheduled block after `segment`, assuming no backlog at its start."""
    released_before = _count_released_before(parts, segment.start)
    scheduled = Counter(
        stream for stream, _, _ in _schedule_blocks(parts, released_before, segment)
    )
    return np.array(
        [
            released_before[i] + scheduled[i] < count
            for i, count in enumerate(_count_released_before(parts, segment.stop))
        ]
    )


def _next_backlog(
    parts: Sequence[int], segment: range, previous: np.ndarray, own: np.ndarray
) -> np.ndarray:
    """Compute per-stream backlog flags after `segment` from the `previous` backlog and its local backlog, `own`.

    Every slot is filled, which determines the backlog size. Carried-over blocks can only delay the local backlog, so
    it always remains unscheduled. The remainder consists of the other available blocks with the latest deadlines.
    """
    period = sum(parts)
    before = _count_released_before(parts, segment.start)
    after = _count_released_before(parts, segment.stop)
    candidates = [
        i
        for i, count in enumerate(after)
        if (previous[i] or count > before[i]) and not own[i]
    ]
    candidates.sort(
        key=lambda i: (_block_deadline(after[i] - 1, parts[i], period), i), reverse=True
    )
    backlog = own.copy()
    backlog[candidates[: sum(after) - segment.stop - own.sum()]] = True
    return backlog


def _make_broadcast_table(
    docs: DataFrame, **columns: Sequence[int] | pa.Array
) -> DataFrame:
    """Build a broadcast lookup table whose size scales with the mixture or the task count, not the corpus."""
    arrays = {
        name: values if isinstance(values, pa.Array) else pa.array(values, pa.int64())
        for name, values in columns.items()
    }
    return broadcast(docs.sparkSession.createDataFrame(pa.table(arrays)))


def _build_phase_table(docs: DataFrame, parts: Sequence[int]) -> DataFrame:
    """Return `schedule_period` as (`stream`, `turn`, `phase`) rows, collecting only one flag per stream and segment."""
    spark, period = docs.sparkSession, sum(parts)
    if period <= _BATCH_SLOTS:
        schedule = schedule_period(parts)
        return _make_broadcast_table(
            docs,
            stream=[stream for stream, _ in schedule],
            turn=[block for _, block in schedule],
            phase=range(period),
        )
    num_segments = min(
        math.ceil(period / max(_BATCH_SLOTS, len(parts))), get_shuffle_partitions(spark)
    )
    segments = [
        range(i * period // num_segments, (i + 1) * period // num_segments)
        for i in range(num_segments)
    ]
    tasks = spark.range(num_segments, numPartitions=num_segments)

    def compute_local_backlogs(segment_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                _local_backlog(parts, segments[i]).tobytes()
                for i in segment_ids.to_pylist()
            ],
            pa.binary(),
        )

    backlogs = [np.zeros(len(parts), bool)]
    for i, local_backlog in sorted(
        tasks.select("id", arrow_udf(compute_local_backlogs, "binary")("id")).collect()
    ):
        backlogs.append(
            _next_backlog(
                parts, segments[i], backlogs[i], np.frombuffer(local_backlog, bool)
            )
        )

    def schedule_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for i in (i for batch in batches for i in batch["id"].to_pylist()):
            start_blocks = (
                np.array(_count_released_before(parts, segments[i].start)) - backlogs[i]
            ).tolist()
            for chunk in batched(
                _schedule_blocks(parts, start_blocks, segments[i]), _BATCH_SLOTS
            ):
                yield pa.record_batch(
                    [pa.array(values, pa.int64()) for values in zip(*chunk)],
                    ["stream", "turn", "phase"],
                )

    return materialize(
        tasks.mapInArrow(schedule_segments, "stream long, turn long, phase long")
    )


def _rank_in_streams(rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Add a zero-based `rank` by `draw` per stream, by ranking within small ranges and adding cumulative offsets.

    Only the per-range counts are collected: one per stream, plus `_RANGES_PER_TASK` per shuffle partition.
    """
    rows_per_range = max(
        1, sum(sizes) // (_RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession))
    )
    widths = [(1 << 62) // math.ceil(max(size, 1) / rows_per_range) for size in sizes]
    rows = with_columns(
        rows.join(
            _make_broadcast_table(rows, stream=range(len(sizes)), width=widths),
            "stream",
        ),
        cut="draw DIV width",
    )
    offsets = {"stream": [], "cut": [], "start": []}
    running_counts = Counter()
    for stream, range_id, count in sorted(
        rows.groupBy("stream", "cut").count().collect()
    ):
        for column, value in zip(
            offsets.values(), (stream, range_id, running_counts[stream]), strict=True
        ):
            column.append(value)
        running_counts[stream] += count
    rank_expr = "start + row_number() OVER (PARTITION BY stream, cut ORDER BY draw) - 1"
    return with_columns(
        rows.join(_make_broadcast_table(rows, **offsets), ["stream", "cut"]),
        rank=rank_expr,
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    *,
    slots: int | None = None,
    block_rows: int = 1,
    seed: int = 0,
    source_column: str = "source",
) -> DataFrame:
    """Return the mixed rows with their schedule columns. Sort by `position`, which is contiguous from 0.

    Each source is shuffled using `seed` and split into blocks of `block_rows` rows. Each row also gets its `block`
    within its source, that block's `release`, `deadline` and `slot`, and its `epoch`. By default the mix ends when any
    source can no longer fill its slot. With more `slots` than that, an exhausted source restarts in a new epoch.

    Text gets no special handling, and duplicate rows or null ids are treated like any other row. Input columns named
    like schedule columns are replaced. Empty input gives an empty result; otherwise a source with a positive weight
    but no rows raises a ValueError.
    """
    if block_rows < 1 or (slots or 0) < 0:
        raise ValueError(
            "A block holds at least one row, and the number of slots cannot be negative."
        )
    names = sorted(mixture.parts)
    parts = mixture.streams
    sort_key = shiftrightunsigned(row_hash(docs, seed), 2)
    rows = docs.select(struct("*"), col(source_column).cast("string"), sort_key).toDF(
        "doc", "source", "draw"
    )
    stream_lookup = _make_broadcast_table(
        docs, source=pa.array(names, pa.string()), stream=range(len(names))
    )
    rows = with_columns(
        rows.join(stream_lookup, "source", "left"),
        stream=f"coalesce(stream, {len(names)})",
    )

    row_counts = dict(rows.groupBy("stream").count().collect())
    sizes = [row_counts.get(stream, 0) for stream in range(len(parts))]
    missing_sources = [
        name
        for name, weight, size in zip([*names, "others"], parts, sizes, strict=True)
        if weight and not size
    ]
    if row_counts and missing_sources:
        raise ValueError(
            f"These sources have parts of the mixture but no rows: {', '.join(missing_sources)}."
        )

    period = sum(parts)
    phases = _build_phase_table(docs, parts)
    streams = _make_broadcast_table(
        docs, stream=range(len(parts)), parts=parts, size=sizes
    )
    if slots is None:
        exhaustion_points = phases.join(streams, "stream").filter(
            f"turn = try_mod(size DIV {block_rows}, parts)"
        )
        slots = (
            exhaustion_points.selectExpr(
                f"min(size DIV {block_rows} DIV parts * {period} + phase)"
            ).first()[0]
            or 0
        )
    full_periods, extra_slots = divmod(slots, max(period, 1))
    extra_blocks = (
        dict(
            phases.filter(f"phase < {extra_slots}").groupBy("stream").count().collect()
        )
        if extra_slots
        else {}
    )
    required_counts = [
        (full_periods * weight + extra_blocks.get(stream, 0)) * block_rows
        for stream, weight in enumerate(parts)
    ]

    streams = _make_broadcast_table(
        docs, stream=range(len(parts)), parts=parts, size=sizes, needed=required_counts
    )
    selected = (
        _rank_in_streams(rows, sizes).join(streams, "stream").filter("rank < needed")
    )
    selected = with_columns(
        selected, epoch="explode(sequence(0L, (needed - 1 - rank) DIV size))"
    )
    selected = with_columns(
        selected,
        block=f"(epoch * size + rank) DIV {block_rows}",
        turn="try_mod(block, parts)",
    )
    scheduled = with_columns(
        selected.join(phases, ["stream", "turn"]),
        slot=f"(block DIV parts) * {period} + phase",
        position=f"slot * {block_rows} + (epoch * size + rank) % {block_rows}",
        release=f"block * {period} DIV parts",
        deadline=f"((block + 1) * {period} + parts - 1) DIV parts",
    )
    doc_columns = [
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in SCHEDULE_COLUMNS
    ]
    return scheduled.select(*doc_columns, *SCHEDULE_COLUMNS)
