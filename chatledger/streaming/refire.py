"""Streaming job variant that publishes when a window closes and fires again for late rows.

`ConversationStream` waits for the allowed lateness to elapse so that it publishes only once. This
job publishes a conversation as a *pane* as soon as the publish-time watermark passes its last row
by the session gap. Rows that then arrive within the allowed lateness trigger one more pane at the
end of that period; a row that extends the conversation reopens its window. Panes are accumulating:
each holds all rows so far and replaces earlier panes in the tables and exports. A message is routed
as late only if, at its publish time, the gap plus the lateness has elapsed since its event time.

Pane timing depends only on publish times, so it is independent of micro-batch boundaries.
"""

from dataclasses import dataclass, replace
from itertools import starmap
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    format_string,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.types import ArrayType

from chatledger.functions.times import instant
from chatledger.jobs.building import RecordBuilder
from chatledger.operators.sessions import WINDOW_KEYS
from chatledger.runtime import together
from chatledger.schemas import COUNT, FLAG, SUMMARY, TEXT, TIME, build_schema
from chatledger.sinks.outputs import Records, build_record_keys, start_day
from chatledger.sinks.tables import LOAD, KeySet, Table
from chatledger.streaming.admission import (
    with_publish_watermark,
    route_messages,
    with_watermark_on,
)
from chatledger.streaming.conversations import ConversationStream
from chatledger.streaming.launch import JOB
from chatledger.streaming.session_state import StateUpdate, track_sessions

PANE = build_schema(SUMMARY, pane=COUNT, fired_at=TIME, log_rows=COUNT)

_PANE_KEYS = (*WINDOW_KEYS, "pane", "fired_at", "is_current")


@dataclass(frozen=True)
class RefiringStream(ConversationStream):
    """Writes each conversation's latest pane to the output tables, and every pane to `panes`."""

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.outputs.catalog:
            raise ValueError("panes cannot be replaced in catalog tables")

    @property
    def panes(self) -> Table:
        """Table of pane summaries, each with its zero-based index and firing time."""
        return self.outputs.table("panes", PANE, start_day("record_key"))

    @property
    def watermark_delay(self) -> int:
        return 0

    def routed(self, messages: DataFrame) -> DataFrame:
        expiry = self.timing.gap_seconds + self.timing.lateness_seconds
        return route_messages(
            messages, self.rules, replace(self.timing, lateness_seconds=expiry)
        )

    def on_clock(self, messages: DataFrame) -> DataFrame:
        return with_publish_watermark(messages, self.timing)

    def deadline(self) -> Column:
        expiry = self.timing.gap_seconds + self.timing.lateness_seconds
        return timestamp_seconds(unix_seconds("event_time") + expiry)

    def due_windows(self, admitted: DataFrame) -> DataFrame:
        marks = admitted.select(
            "session",
            "publish_time",
            self.deadline().alias("deadline"),
            unix_seconds("publish_time").alias("arrival"),
            unix_seconds("event_time").alias("second"),
            self._ranked_timestamp().alias("text"),
        )
        tracker = PaneTracker(self.timing.gap_seconds, self.timing.lateness_seconds)
        return track_sessions(with_watermark_on(marks, "deadline"), tracker).select(
            "session",
            timestamp_seconds("first").alias("window_start"),
            timestamp_seconds("last").alias("last_event_time"),
            timestamp_seconds("fired").alias("fired_at"),
            "pane",
            "replaces",
            "is_current",
        )

    def publish(
        self, builder: RecordBuilder, windows: DataFrame, journal: DataFrame
    ) -> None:
        rows = self.rows_of(windows.select(*_PANE_KEYS, "last_event_time"), journal)
        pane_rows = rows.where(col("publish_time") < col("fired_at"))
        records = builder.build(
            self.stored(builder, pane_rows), _PANE_KEYS, log_rows=count("*")
        )
        current_records = Records(*(df.where("is_current") for df in records))
        together(
            self.outputs.spark,
            lambda: self.panes.append(records.summaries, builder.load),
            lambda: self.outputs.append(current_records, builder.load),
        )
        replaced_df = windows.select(explode("replaces").alias("record_key"))
        stale_keys = self._earlier_panes(builder, replaced_df)
        if stale_keys.loads:
            empty_records = Records(*(df.limit(0) for df in records))
            self.outputs.replace(builder.scratch, empty_records, JOB, stale_keys)

    def _ranked_timestamp(self) -> Column:
        """Return a string sort key for a conversation's rows; its last token is the timestamp."""
        if not self.rules.order_by_instant:
            return col("timestamp")
        return format_string(
            "%020d %s", unix_micros(instant(col("timestamp"))), "timestamp"
        )

    def _earlier_panes(self, builder: RecordBuilder, replaced_df: DataFrame) -> KeySet:
        """Return the replaced keys and the earlier micro-batches that published them."""
        keys = build_record_keys(builder.scratch, replaced_df)
        panes = self.panes.read(keys.periods).join(
            keys.values, "record_key", "left_semi"
        )
        loads = panes.where(col(LOAD) != builder.load).select(LOAD).distinct()
        return keys._replace(loads=[load_id for (load_id,) in loads.collect()])


class WindowState(NamedTuple):
    """A conversation's window bounds, latest arrival, next firing time and published keys."""

    first: int
    last: int
    arrival: int
    least_text: str
    due: int | None
    panes: int
    published: list[str]


class Firing(NamedTuple):
    """A pane whose firing time has been reached."""

    session: str | None
    first: int
    last: int
    pane: int
    fired: int
    record_key: str | None
    replaces: list[str]


@dataclass(frozen=True)
class PaneTracker:
    """Updates a session's windows in arrival order and determines when each one fires."""

    gap: int
    lateness: int

    item_type = """struct<
        first bigint, last bigint, arrival bigint, least_text string, due bigint, panes bigint,
        published array<string>>"""
    mark_fields = ("arrival", "second", "text")
    output_schema = build_schema(
        session=TEXT,
        first=COUNT,
        last=COUNT,
        pane=COUNT,
        fired=COUNT,
        record_key=TEXT,
        replaces=ArrayType(TEXT),
        is_current=FLAG,
    )

    def thin(self, marks: pd.DataFrame) -> pd.DataFrame:
        return marks.sort_values("text").drop_duplicates(
            ["session", "arrival", "second"]
        )

    def step(
        self, session: str | None, items: list, marks: set[tuple], watermark: int
    ) -> StateUpdate:
        windows, firings = list(starmap(WindowState, items)), []
        for arrival, event_time, sort_key in sorted(marks):
            windows = self._advanced(session, windows, arrival, firings)
            windows = self._with_row(
                windows,
                WindowState(event_time, event_time, arrival, sort_key, None, 0, []),
            )
        windows = self._advanced(session, windows, watermark, firings)

        output, replaced_keys = [], set()
        for firing in reversed(firings):
            output.append((*firing, firing.record_key not in replaced_keys))
            replaced_keys.update(firing.replaces)
        next_timeout = min(
            (window.due or self._expiry(window) for window in windows), default=None
        )
        return StateUpdate(list(map(tuple, windows)), next_timeout, output)

    def _with_row(
        self, windows: list[WindowState], row: WindowState
    ) -> list[WindowState]:
        overlapping = [
            w
            for w in [row, *windows]
            if w.first - self.gap < row.first < w.last + self.gap
        ]
        starts, ends, arrivals, sort_keys, _, pane_counts, published = zip(
            *overlapping, strict=True
        )
        close_time = max(ends) + self.gap
        arrival = max(arrivals)
        fire_time = (
            close_time if arrival < close_time else close_time + self.lateness + 1
        )
        keys = [key for window_keys in published for key in window_keys]
        merged = WindowState(
            min(starts),
            max(ends),
            arrival,
            min(sort_keys),
            fire_time,
            max(pane_counts),
            keys,
        )
        return [window for window in windows if window not in overlapping] + [merged]

    def _advanced(
        self,
        session: str | None,
        windows: list[WindowState],
        now: int,
        firings: list[Firing],
    ) -> list[WindowState]:
        """Append due panes to `firings` and return the windows an admitted row can still update."""
        active_windows = []
        for window in windows:
            first, last, _, min_sort_key, fire_time, pane_count, published = window
            if fire_time is not None and fire_time <= now:
                key = (
                    None if session is None else f"{session}_{min_sort_key.split()[-1]}"
                )
                firings.append(
                    Firing(session, first, last, pane_count, fire_time, key, published)
                )
                window = window._replace(
                    due=None, panes=pane_count + 1, published=[key] if key else []
                )
            if self._expiry(window) > now:
                active_windows.append(window)
        return active_windows

    def _expiry(self, window: WindowState) -> int:
        return window.last + 2 * self.gap + self.lateness
