"""PII detection and masking by anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at-signs, URL schemes, numeric prefixes and
keywords that precede an identifier. Parsers only run around those matches, so ordinary prose costs
one scan regardless of the number of detectors. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from chatledger.llm import pii_parsers as parsers
from chatledger.llm.pii_parsers import DIGITS, HEX, ParseResult
from chatledger.llm.staging import sanitize_text, unique_column_name
from chatledger.llm.words import apply_in_slices


class PiiDetector(NamedTuple):
    """The lowercase anchor strings for one kind of PII, and the parser to run at each match."""

    anchors: tuple[str, ...]
    parse: Callable[[str, int, int, int], ParseResult]


class Span(NamedTuple):
    """A PII match, with code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def _string_product(*parts: Iterable[str]) -> tuple[str, ...]:
    return tuple(map("".join, product(*parts)))


PII_DETECTORS = {
    "email": PiiDetector(("@",), parsers.email),
    "ip": PiiDetector(_string_product(DIGITS, ".", DIGITS), parsers.ipv4),
    "card": PiiDetector(_string_product(DIGITS, ("", " ", "-"), DIGITS), parsers.card),
    "phone": PiiDetector(_string_product("+", DIGITS), parsers.phone),
    "mailbox": PiiDetector(("@", "[at]", "(at)", " [at] ", " (at) "), parsers.mailbox),
    "ipv6": PiiDetector(_string_product(HEX, ":", HEX | {":"}), parsers.ipv6),
    "credentials": PiiDetector(("://",), parsers.credentials),
    "tel": PiiDetector(
        ("tel", "phone", "telephone", "mobile", "fax", "sms"), parsers.local_phone
    ),
    "iban": PiiDetector(("iban", "account"), parsers.iban),
    "account": PiiDetector(
        ("account", "acct", "konto", "compte", "cuenta"), parsers.account
    ),
    "ssn": PiiDetector(("ssn", "social security"), parsers.social_security),
    "secret": PiiDetector(
        ("password", "passwd", "secret", "token", "apikey", "api_key"), parsers.secret
    ),
}
# PII kinds identified by format alone. Each is detected independently of all other kinds.
BASE_KINDS = ("email", "ip", "card", "phone")

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_FINDINGS_SCHEMA = (
    "struct<spans array<struct<kind string, start long, end long>>, masked string>"
)


def detect_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a `pii_spans` column with the `kind`, `start` and exclusive `end` of each PII match.

    Offsets are in code points. Spans are sorted by start, then in `PII_DETECTORS` order. Matches of
    the same kind are leftmost and non-overlapping, and substrings of a candidate that fails
    validation are not retried. Different kinds may overlap. Null or empty texts have no spans.
    Every row is scanned independently and in full, including long and duplicate rows.
    """
    return docs.withColumn("pii_spans", _scan_for_pii(text).spans)


def mask_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `pii_spans` as in `detect_pii`, and replace each match with a placeholder like `[EMAIL]`.

    Overlapping matches share the first match's placeholder. Null and PII-free texts are unchanged.
    """
    result_col = unique_column_name()
    updates = {
        text: coalesce(col(result_col).masked, col(text)),
        "pii_spans": col(result_col).spans,
    }
    return (
        docs.withColumn(result_col, _scan_for_pii(text))
        .withColumns(updates)
        .drop(result_col)
    )


class PiiScanner:
    """A PII scanner backed by one Aho-Corasick automaton over all detector anchors."""

    def __init__(self) -> None:
        detectors_by_anchor = defaultdict(list)
        for index, (kind, detector) in enumerate(PII_DETECTORS.items()):
            for anchor in detector.anchors:
                detectors_by_anchor[anchor].append((index, kind, detector.parse))
        self._automaton = ahocorasick.Automaton()
        for anchor, detectors in detectors_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), detectors))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans in `text`, dropping non-base spans with the bounds of a base span."""
        lowercased = text.encode().lower().decode()
        resume_offsets = [0] * len(PII_DETECTORS)
        matches = []
        for last_pos, (length, detectors) in self._automaton.iter(lowercased):
            start = last_pos + 1 - length
            for index, kind, parse in detectors:
                if start >= resume_offsets[index]:
                    resume_offsets[index], bounds = parse(
                        lowercased, start, last_pos + 1, resume_offsets[index]
                    )
                    if bounds:
                        matches.append((bounds[0], index, Span(kind, *bounds)))
        spans = [span for _, _, span in sorted(matches)]
        base_bounds = {span[1:] for span in spans if span.kind in BASE_KINDS}
        return [
            span
            for span in spans
            if span.kind in BASE_KINDS or span[1:] not in base_bounds
        ]


def _scan_for_pii(text: str) -> Column:
    @arrow_udf(_FINDINGS_SCHEMA)
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()

        def scan_slice(text_slice: pa.Array) -> pa.Array:
            texts = text_slice.to_pylist()
            spans = [scanner.spans(doc) for doc in texts]
            masked = [
                _mask_spans(doc, doc_spans) if doc_spans else None
                for doc, doc_spans in zip(texts, spans)
            ]
            columns = [
                pa.array(spans, pa.list_(_SPAN_TYPE)),
                pa.array(masked, pa.string()),
            ]
            return pa.StructArray.from_arrays(columns, ["spans", "masked"])

        for texts in batches:
            yield apply_in_slices(scan_slice, texts)

    return scan_batches(sanitize_text(text))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
