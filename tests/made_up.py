"""Test data builders. All chat turns, IDs and corrupted texts are synthetic."""

import csv
import io
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatledger import vocabulary as words
from chatledger.operators.parsing import DEFAULTS
from chatledger.schemas import LOG_LINE, MESSAGE, PARSED_LOG

START = datetime(2024, 3, 10, 12, tzinfo=UTC)
FALLBACK = "General Fallback"

EDGE_CASE_TEXTS = [
    'say "cheese", twice',
    '"',
    '""',
    '","',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends in a break\n",
    '\n"\n\n"",\n',
    "  padded\t ",
    " ",
    "null",
    "NaN",
    "#not a comment",
    "café cafe\u0301 \U0001f64f 订单\u00a0",
    "line\u2028separator",
    "\ufeffmark, \uffff and \x00 and \x1a",
    "\x00",
    "record_lookup_key,timestamp",
    "long, " * 5_000,
]


def utc_time(seconds: float) -> datetime:
    """Return the timezone-aware UTC datetime `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def naive_time(seconds: float) -> datetime:
    """Return `utc_time(seconds)` as a naive UTC datetime, for comparison with results."""
    return utc_time(seconds).replace(tzinfo=None)


def log_timestamp(seconds: float) -> str:
    """Format `utc_time(seconds)` as an ISO 8601 log timestamp."""
    return naive_time(seconds).isoformat(timespec="milliseconds") + "Z"


def entry(
    log_type: str | None,
    body: str | None,
    session: str | None = "s",
    time: float | str | None = 0,
    request_id: str | None = "r",
    **extra_fields: object,
) -> str:
    """Build a JSON log entry. `time` is either seconds after `START` or a raw timestamp string."""
    return json.dumps(
        {
            "timestamp": log_timestamp(time) if isinstance(time, int | float) else time,
            "trace": session,
            "labels": {"type": log_type, "request_id": request_id},
            "textPayload": None if body is None else f"Logged : {body}",
            **extra_fields,
        }
    )


def make_user_request(text: str = "where is my order", **envelope: object) -> str:
    """Build a user request log entry."""
    query = {"text": {"textInputs": [{"text": text}]}}
    return entry(
        words.USER_REQUEST, json.dumps({"query_input": json.dumps(query)}), **envelope
    )


def make_webhook_request(
    caller_payload: dict | None = None,
    query_result: dict | None = None,
    **envelope: object,
) -> str:
    """Build a webhook request log entry."""
    body = {
        "queryResult": query_result or {},
        "originalDetectIntentRequest": {"payload": caller_payload or {}},
    }
    return entry(words.WEBHOOK_REQUEST, json.dumps(body), **envelope)


def make_sentiment_payload(score: object, magnitude: object = 1.0) -> dict:
    """Build the sentiment analysis section of a webhook request."""
    return {
        "sentimentAnalysisResult": {
            "queryTextSentiment": {"score": score, "magnitude": magnitude}
        }
    }


def make_webhook_response(text: str = "on its way", **envelope: object) -> str:
    """Build a webhook response log entry."""
    body = {"fulfillmentMessages": [{"text": {"text": [text]}}]}
    return entry(words.WEBHOOK_RESPONSE, json.dumps(body), **envelope)


def make_agent_response(
    intent: str = "order.status", body_prefix: str = "", **envelope: object
) -> str:
    """Build an agent response log entry, inserting `body_prefix` before the default fields."""
    body = f'{{\n{body_prefix} score: 0.9\n intent_name: "{intent}"\n speech: "Here you go"\n}}'
    return entry(words.AGENT_RESPONSE, body, **envelope)


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: StructType
) -> pa.Table:
    """Build an Arrow table from rows given as mappings or as sequences in schema order."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: StructType
) -> DataFrame:
    """Build a DataFrame from rows given as mappings or as sequences in schema order."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def log_lines(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Build a DataFrame of log entries as numbered lines of a single log file."""
    rows = [
        ("2024/03/10/12.json", line_number, text)
        for line_number, text in enumerate(lines, start=1)
    ]
    return make_df(spark, rows, LOG_LINE)


def log_row(time: float | str | None = 0, **fields: object) -> dict:
    """Build a flattened log row: an agent response if `intent` is set, otherwise a user request."""
    return {
        **DEFAULTS,
        "session": "s",
        "timestamp": log_timestamp(time) if isinstance(time, int | float) else time,
        "log_type": (
            words.AGENT_RESPONSE if fields.get("intent") else words.USER_REQUEST
        ),
        "request_id": "r",
        "raw_payload": "",
        **fields,
    }


def parsed_logs(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of flattened log rows, assigning `seq` in input order."""
    return make_df(
        spark,
        [{"seq": seq, **row} for seq, row in enumerate(rows, start=1)],
        PARSED_LOG,
    )


def messages(
    spark: SparkSession, deliveries: Iterable[tuple[int, float, str]]
) -> DataFrame:
    """Build a DataFrame of topic messages from (ID, publish time in seconds, text) tuples."""
    return make_df(
        spark,
        [(message_id, utc_time(time), text) for message_id, time, text in deliveries],
        MESSAGE,
    )


def make_csv_text(header: Sequence[str], rows: Iterable[Mapping]) -> str:
    """Serialize rows to CSV text, including only the columns in `header`."""
    text = io.StringIO()
    writer = csv.DictWriter(text, header, extrasaction="ignore", lineterminator="\n")
    writer.writeheader()
    writer.writerows(rows)
    return text.getvalue()


def write_files(root: Path, files: Mapping[str, str | Sequence[str]]) -> str:
    """Write each string or list of lines to its path under `root` and return the root path."""
    for relative_path, content in files.items():
        text = (
            content
            if isinstance(content, str)
            else "".join(f"{line}\n" for line in content)
        )
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(text.encode())
    return str(root)


def read_csv_files(folder: Path | str) -> list[list[list[str]]]:
    """Parse the CSV part files under `folder` in path order, using Python's `csv` module."""
    return [
        list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
        for path in sorted(Path(folder).rglob("part-*.csv"))
    ]


def snapshot_files(folder: Path | str) -> dict[Path, bytes]:
    """Return the contents of every data file under `folder`, keyed by path."""
    paths = (path for path in Path(folder).rglob("*") if path.name[0] not in "._")
    return {path: path.read_bytes() for path in paths if path.is_file()}
