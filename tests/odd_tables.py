"""Generate a small random dataset with many ties, boundary values, nulls and duplicates.

All chat turns, IDs and corrupted text are synthetic test data.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from chatledger import vocabulary as words
from chatledger.functions.times import DAY, HOUR
from chatledger.schemas import SUMMARY, TRANSCRIPT
from chatledger.sources.dataset import TABLES
from tests import made_up
from tests.made_up import log_timestamp, utc_time

SESSIONS = [*(f"s{number}" for number in range(30)), "", "S1", "Café tablet/1", " a_b "]
INTENTS = [
    *["order.status", "store.hours", made_up.FALLBACK] * 4,
    *[words.ESCALATION_INTENT, words.FEEDBACK_INTENT] * 2,
    "Fallback",
    "Fallback after Fallback",
    "x fallback",
]
TEXTS = [*made_up.EDGE_CASE_TEXTS[:-1], "", "hi", "hi", "Hi", "Track  it", "track it\n"]
SHOPPERS = ["007", "7", "12", "13", "14", "15", "", words.UNKNOWN_SHOPPER]
MALFORMED_TIMES = ["", "1710072000000", "2024-03-10 12:00:00", "2024-02-30T00:00:00Z"]

# Seconds from the test base time to the query boundaries: midnight on 4, 8, 11 and 15 March.
MIDNIGHT_OFFSETS = [days * DAY + 12 * HOUR for days in (-7, -3, 0, 4)]
EVENT_GAPS = [0, 0, 0.25, 0.5, 1, 1, 29, 30, 31, 59, 60, 300, 899, 899.5, 900, 901]
PUBLISH_LAGS = [
    *[0.5] * 12,
    0,
    200,
    299.999,
    300,
    300.001,
    700,
    1_100,
    1_200,
    1_300,
    -5,
    -2 * HOUR,
]


class RandomSource(random.Random):
    """Random generator for all values and records in the dataset."""

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def or_null(self, value: object, probability: float = 0.05) -> object:
        return None if self.chance(probability) else value

    def timeline(self) -> list[tuple[str | None, float]]:
        """Return (session, time) events, skewed so the kiosk session has about a third."""
        events = []
        for session, length in [
            *((name, 12) for name in [*SESSIONS, None]),
            ("kiosk", 200),
        ]:
            event_time = self.choice(MIDNIGHT_OFFSETS) - self.choice(
                [0, 1, 900, 1_800, 5_000]
            )
            for _ in range(self.randint(1, 2 * length) if length < 100 else length):
                events.append((session, event_time))
                event_time += self.choice(EVENT_GAPS)
        return events

    def time_text(self, seconds: float, session: str | None) -> str | None:
        if self.chance(0.03):
            return self.choice(MALFORMED_TIMES)
        text = log_timestamp(seconds)
        variants = [text, text.replace(".000", ""), text.replace("Z", "000999Z")]
        return self.or_null(self.choice(variants), 0 if session == "kiosk" else 0.005)

    def entry(self, session: str | None, seconds: float) -> str:
        envelope = {
            "session": session,
            "time": self.time_text(seconds, session),
            "request_id": self.or_null(self.choice(["r1", "r1", "r2", ""])),
            "insertId": self.or_null(f"e{self.randrange(2_000)}"),
        }
        text = self.choice(TEXTS)
        caller = {
            "origin": self.choice([None, "BM", "SITE", "SITE", "bm"]),
            "userId": self.or_null(
                f"extShopperId={self.choice([*SHOPPERS, 'null'])}&storeId=1"
            ),
        }
        result = {
            "queryText": self.or_null(text),
            **made_up.make_sentiment_payload(self.score(), self.magnitude()),
        }
        rating = f' resolved_query: "user feedback {self.randrange(12)}"\n'
        other_types = [
            words.WEBHOOK_ERROR,
            "request_audit",
            "handover_request",
            "OTHER_REQUEST",
        ]
        other_type = self.or_null(
            self.choice(other_types), 0 if session == "kiosk" else 0.1
        )
        line = self.choice(
            [
                *[made_up.make_user_request(text, **envelope)] * 4,
                *[made_up.make_agent_response(self.choice(INTENTS), rating, **envelope)]
                * 8,
                *[made_up.make_webhook_request(caller, result, **envelope)] * 3,
                made_up.make_webhook_response(text, **envelope),
                made_up.entry(other_type, "timed out", **envelope),
                made_up.entry(
                    self.choice(words.EXCHANGE_ORDER), self.broken_body(), **envelope
                ),
            ]
        )
        corrupted_lines = [
            line[:-9],
            f"[{line}]",
            line + line,
            "",
            line.replace('"trace"', '"span"'),
        ]
        return self.choice(corrupted_lines) if self.chance(0.03) else line

    def broken_body(self) -> str | None:
        no_inputs = json.dumps({"query_input": '{"text": {"textInputs": []}}'})
        return self.choice(
            [None, "", "{", "{}", "{} x", '{"fulfillmentMessages": []}', no_inputs]
        )

    def score(self) -> float:
        return self.randint(-10, 10) / 10

    def magnitude(self) -> float:
        return self.choice([0.0, 0.05, 0.15, 0.25, 1.0])

    def parsed_log(self, session: str | None, seconds: float) -> dict:
        log_types = [
            *words.EXCHANGE_ORDER,
            *[words.AGENT_RESPONSE] * 3,
            words.WEBHOOK_ERROR,
        ]
        log_type = self.choice(log_types)
        return made_up.log_row(
            self.time_text(seconds, session),
            session=session,
            message=self.or_null(self.choice(TEXTS)),
            intent=(
                self.choice([*INTENTS, ""]) if log_type == words.AGENT_RESPONSE else ""
            ),
            origin=self.or_null("BM" if self.chance(0.05) else "SITE"),
            event=self.or_null(
                self.choice(["", "", "order.status", words.GREETING_EVENT])
            ),
            log_type=self.or_null(log_type, 0 if session == "kiosk" else 0.005),
            request_id=self.or_null(self.choice(["r1", "r2", "r3", "r4", ""])),
            sentiment_score=self.or_null(self.score()),
            sentiment_magnitude=self.magnitude(),
            match_confidence=self.random(),
            feedback_score=self.choice([0, 0, 0, -1, 2, 5, 9]),
            ext_shopper_id=(
                str(self.randrange(70))
                if self.chance(0.15)
                else self.choice(SHOPPERS[-2:])
            ),
        )

    def summary(self, session: str, seconds: float) -> dict:
        values = [
            f"{session}_{log_timestamp(seconds)}",
            utc_time(seconds),
            session,
            self.randrange(3),
            self.chance(0.3),
            self.choice(["SITE", "BM"]),
            self.randrange(3),
            self.choice([-1, -1, 0, 1, 5, 9]),
            self.randint(-1_000, 1_000) / 1_000,
            self.choice(SHOPPERS),
        ]
        return dict(zip(SUMMARY.names, map(self.or_null, values), strict=True))

    def line(self, record_key: str, seconds: float) -> dict:
        values = [
            record_key,
            utc_time(seconds + self.choice([*EVENT_GAPS, DAY, 3 * DAY])),
            self.choice(TEXTS),
            self.choice(TEXTS),
            self.choice([*INTENTS, ""]),
            "",
            self.score(),
            self.magnitude(),
            self.chance(0.3),
            self.choice([0.1, 0.7, 0.95]),
        ]
        return dict(zip(TRANSCRIPT.names, map(self.or_null, values), strict=True))

    def with_repeats(self, rows: list) -> list:
        return [row for row in rows for _ in range(self.choice([*[1] * 8, 2, 3]))]

    def export(self, columns: list[str], rows: list[dict]) -> str:
        header = self.choice(
            [columns, columns, columns[:-1], columns[::-1], ["note", *columns]]
        )
        formatted_rows = [
            {
                **row,
                "timestamp": row["timestamp"]
                and f"{row['timestamp']:%Y-%m-%dT%H:%M:%S.%fZ}",
            }
            for row in rows
        ]
        return (
            "" if self.chance(0.05) else made_up.make_csv_text(header, formatted_rows)
        )


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write the six tables to `output_dir` as Parquet and return its path."""
    rng = RandomSource(seed)
    entries = [(time, rng.entry(session, time)) for session, time in rng.timeline()]

    lines = []
    for time, text in rng.with_repeats(entries):
        day = f"{utc_time(time + rng.choice([*[0] * 20, 5 * DAY])):%Y/%m/%d}"
        invalid_suffixes = [".json", "/a.json.tmp", "/x/a.json"]
        name = rng.choice([*["/a.json", "/_b 12:00.json"] * 20, *invalid_suffixes])
        lines.append((day + name, len(lines) + 1, text))

    published = [
        (int(time) + rng.choice(PUBLISH_LAGS), text)
        for time, text in rng.with_repeats(entries)
    ]
    messages = [
        (message_id, utc_time(time), text)
        for message_id, (time, text) in enumerate(published[20:])
    ]

    parsed_rows = rng.with_repeats([rng.parsed_log(*event) for event in rng.timeline()])
    rng.shuffle(parsed_rows)

    day_offsets = [*MIDNIGHT_OFFSETS, -60 * DAY, -53 * DAY, -52 * DAY, -20 * DAY]
    starts = {
        (name, rng.choice(day_offsets) - rng.choice([0, 1, 900]))
        for name in SESSIONS * 6
    }
    summaries, transcript = [], []
    files = {f"{words.SUMMARIES}/": "", "analytics_batch_2024-01": ""}
    for session, time in sorted(starts):
        record_key = f"{session}_{log_timestamp(time)}"
        versions = [
            rng.summary(session, time) for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]
        turns = [rng.line(record_key, time) for _ in range(rng.randrange(6))]
        if rng.chance(0.8):
            summaries += rng.with_repeats(versions)
            transcript += rng.with_repeats(turns)
        for prefix in ("analytic_record", "analytic_records")[: rng.randrange(3)]:
            rng.shuffle(versions)
            files[f"{words.SUMMARIES}/{prefix}_{record_key}"] = rng.export(
                SUMMARY.names, versions
            )
        path = f"{words.TRANSCRIPTS}/conversation_record_{record_key}"
        files[path] = rng.export(TRANSCRIPT.names, turns)

    tables = {
        "log_lines": lines,
        "log_messages": rng.with_repeats(messages),
        "parsed_logs": [{"seq": seq, **row} for seq, row in enumerate(parsed_rows)],
        words.SUMMARIES: summaries,
        words.TRANSCRIPTS: transcript,
        "export_files": files.items(),
    }
    for name, rows in tables.items():
        pq.write_table(
            made_up.make_arrow_table(rows, TABLES[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
