"""Lightweight per-session state in Spark's state store, with event-time timeouts.

PySpark converts every column to and from pandas separately for each session, which costs far more
than the tracker logic itself. Marks (the per-event fields a tracker needs) and output rows are
therefore each packed into a single column for the conversion.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, struct, to_json, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from chatledger.schemas import build_schema

# A task buffers marks up to this threshold so that they can be pruned together.
MARK_PRUNE_THRESHOLD = 200_000

_EMITTED_COLUMNS = pd.Index(["emitted"])


class StateUpdate(NamedTuple):
    """A session's new state, next timeout in epoch seconds, and output rows."""

    items: list[tuple]
    wake_up: int | None
    output: list[tuple]


class SessionTracker(Protocol):
    """Maintains per-session state as a list of small items. Times are epoch seconds."""

    item_type: str
    mark_fields: tuple[str, ...]
    output_schema: StructType

    def thin(self, marks: pd.DataFrame) -> pd.DataFrame:
        """Drop redundant marks before the shuffle to limit the data sent for hot sessions."""

    def step(
        self, session: str | None, items: list, marks: set[tuple], watermark: int
    ) -> StateUpdate:
        """Apply new marks and advance to the watermark. State is removed if no items remain."""


def track_sessions(marks: DataFrame, tracker: SessionTracker) -> DataFrame:
    """Run `tracker` over rows containing `session`, a watermarked timestamp and the mark fields."""
    pruned_df = marks.mapInPandas(partial(_prune_marks, tracker), marks.schema)
    return (
        _serialize_marks(pruned_df, tracker.mark_fields)
        .groupBy("session")
        .applyInPandasWithState(
            partial(_update_session_state, tracker),
            build_schema(emitted=ArrayType(tracker.output_schema)),
            f"items array<{tracker.item_type}>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(inline("emitted"))
    )


def _serialize_marks(marks: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Encode marks as JSON and the watermarked column as time-zone-independent microseconds."""
    (time_field,) = (
        field for field in marks.schema if field.name not in ("session", *fields)
    )
    return marks.select(
        "session",
        unix_micros(time_field.name).alias(
            time_field.name, metadata=time_field.metadata
        ),
        to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("mark"),
    )


def _prune_marks(
    tracker: SessionTracker, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(tracker.thin(batch))
        if sum(map(len, buffer)) > MARK_PRUNE_THRESHOLD:
            yield tracker.thin(pd.concat(buffer, ignore_index=True))
            buffer = []
    if buffer:
        yield tracker.thin(pd.concat(buffer, ignore_index=True))


def _update_session_state(
    tracker: SessionTracker,
    key: tuple,
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    marks = set()
    if not state.hasTimedOut:
        for batch in batches:
            marks_json = ",".join(batch["mark"].tolist())
            marks.update(tuple(mark.values()) for mark in json.loads(f"[{marks_json}]"))
    items = state.get[0] if state.exists else []
    result = tracker.step(key[0], items, marks, state.getCurrentWatermarkMs() // 1000)
    if result.items:
        state.update((result.items,))
        state.setTimeoutTimestamp(result.wake_up * 1000)
    else:
        state.remove()
    if result.output:
        cell = np.empty((1, 1), object)
        cell[0, 0] = result.output
        yield pd.DataFrame(cell, columns=_EMITTED_COLUMNS, dtype=object)
