"""Emit one alert per active conversation with repeated bot fallbacks."""

from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple, Self

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds, when

from chatledger.functions import turns
from chatledger.rules import Rules, Timing
from chatledger.schemas import COUNT, FLAG, TEXT, build_schema
from chatledger.streaming.admission import admitted
from chatledger.streaming.session_state import StateUpdate, track_sessions

PLAIN, FALLBACK, ESCALATION = range(3)
_NEVER_SENTINEL = 2**62


def fallback_alerts(
    messages: DataFrame,
    rules: Rules = Rules(),
    timing: Timing = Timing(),
    threshold: int = 3,
) -> DataFrame:
    """Return an append-mode stream of alerts, each at a conversation's `threshold`-th fallback.

    An alert is emitted as soon as the watermark has passed that fallback, when no admitted message
    can change it any more; the conversation may still be open.
    """
    is_fallback = turns.is_fallback(rules)
    kind = (
        when(is_fallback, FALLBACK)
        .when(turns.is_escalation(), ESCALATION)
        .otherwise(PLAIN)
    )
    events = (
        admitted(messages, rules, timing)
        .where(col("session").isNotNull())
        .select(
            "session",
            "event_time",
            unix_seconds("event_time").alias("second"),
            kind.alias("kind"),
            when(is_fallback, col("message_id")).otherwise(0).alias("message_id"),
        )
    )
    return track_sessions(events, AlertTracker(timing.gap_seconds, threshold)).select(
        "session",
        timestamp_seconds("first").alias("conversation_start"),
        timestamp_seconds("second").alias("alert_time"),
        "already_escalated",
    )


class ConversationState(NamedTuple):
    """The state stored for an open conversation."""

    first: int
    last: int
    escalated_at: int
    fallbacks: list[tuple[int, int]]
    alerted: bool

    @classmethod
    def of(cls, epoch_second: int, kind: int, message_id: int) -> Self:
        """Create the state for a single-message conversation."""
        escalated_at = epoch_second if kind == ESCALATION else _NEVER_SENTINEL
        fallbacks = [(epoch_second, message_id)] if kind == FALLBACK else []
        return cls(epoch_second, epoch_second, escalated_at, fallbacks, False)

    def joined(self, other: Self, threshold: int) -> Self:
        """Merge with `other`, which must not start before this conversation."""
        return ConversationState(
            self.first,
            max(self.last, other.last),
            min(self.escalated_at, other.escalated_at),
            sorted(set(map(tuple, [*self.fallbacks, *other.fallbacks])))[:threshold],
            self.alerted or other.alerted,
        )


@dataclass(frozen=True)
class AlertTracker:
    """Tracks each open conversation's bounds, first escalation and earliest fallbacks."""

    gap: int
    threshold: int

    item_type = """struct<
        first bigint, last bigint, escalated_at bigint,
        fallbacks array<struct<second bigint, message_id bigint>>, alerted boolean>"""
    mark_fields = ("second", "kind", "message_id")
    output_schema = build_schema(
        session=TEXT, first=COUNT, second=COUNT, already_escalated=FLAG
    )

    def thin(self, events: pd.DataFrame) -> pd.DataFrame:
        """Keep the first `threshold` distinct events and the last per session, kind and bucket.

        A gap-sized time bucket cannot contain a session gap, so no other event affects the result.
        """
        events = events.drop_duplicates().sort_values(["second", "message_id"])
        grouped = events.groupby(["session", "kind", events["second"] // self.gap])
        return events[
            (grouped.cumcount() < self.threshold)
            | (grouped.cumcount(ascending=False) == 0)
        ]

    def step(
        self, session: str, state_items: list, events: set[tuple], watermark: int
    ) -> StateUpdate:
        alerts, open_states, timeouts = [], [], []
        for state in self._merged(
            [
                *starmap(ConversationState, state_items),
                *starmap(ConversationState.of, events),
            ]
        ):
            if not state.alerted and len(state.fallbacks) == self.threshold:
                alert_time = state.fallbacks[-1][0]
                if alert_time <= watermark:
                    alerts.append(
                        (
                            session,
                            state.first,
                            alert_time,
                            state.escalated_at <= alert_time,
                        )
                    )
                    state = state._replace(alerted=True)
                else:
                    timeouts.append(alert_time)
            if state.last + self.gap > watermark:
                open_states.append(tuple(state))
                timeouts.append(state.last + self.gap)
        return StateUpdate(open_states, min(timeouts, default=None), alerts)

    def _merged(self, states: list[ConversationState]) -> list[ConversationState]:
        merged: list[ConversationState] = []
        for state in sorted(states, key=lambda s: s.first):
            if merged and state.first - merged[-1].last < self.gap:
                merged[-1] = merged[-1].joined(state, self.threshold)
            else:
                merged.append(state)
        return merged
