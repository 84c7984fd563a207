"""Check each query on the sample tables against brute-force or tokenizer library results."""

import base64
import hashlib
import html
import math
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chatledger.llm import queries
from chatledger.llm.tokenizing import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import split


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def run(spark, folder):
    return lambda query: sorted(query(spark, str(folder)).collect())


def column(folder, table_name, sort_key, column_name):
    return (
        pq.read_table(folder / f"{table_name}.parquet")
        .sort_by(sort_key)[column_name]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def texts(folder):
    return column(folder, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def pages(folder):
    return column(folder, "pages", "page_id", "html")


def token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_substring_dedup(run, texts):
    deduplicated = brute_force.remove_duplicate_spans(texts, 35)
    assert [row[1:] for row in run(queries.substring_dedup)] == [
        (
            len(words),
            len(words) - len(remaining_words),
            sha256(" ".join(remaining_words)),
        )
        for words, remaining_words in zip(map(split, texts), deduplicated)
    ]


def test_personal_data(run, texts):
    rows = run(queries.personal_data)
    for row, spans in zip(rows, map(brute_force.base_spans, texts), strict=True):
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        kinds = [kind for kind, _, _ in spans]
        assert row[1:6] == (
            *map(kinds.count, brute_force.PII_PATTERNS),
            sha256(",".join(formatted_spans)),
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_near_dedup(run, texts):
    cluster_ids = brute_force.find_near_duplicate_clusters(texts)
    assert [row.class_id for row in run(queries.near_dedup)] == cluster_ids


def test_html_main_text(run, pages):
    articles = (re.search("(?s)<article>(.*)</article>", page)[1] for page in pages)
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    rows = run(queries.html_main_text)
    assert [row[2:] for row in rows] == [(text, len(text)) for text in expected]


def test_byte_bpe_round_trip(run, texts):
    assert [row[1:] for row in run(queries.byte_bpe_round_trip)] == [
        (len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for ids, text in zip(token_ids("byte_bpe_50k.json", texts), texts)
    ]


def test_quality_rules_agree_with_held_out_labels(spark, data_root):
    folder = data_root / "sf0.01"
    rows = sorted(queries.quality_rules(spark, str(folder)).collect())
    texts = column(folder, "documents", "doc_id", "text")
    assert [row[1:7] for row in rows] == list(map(brute_force.quality_counts, texts))
    labels = pq.read_table(folder / "labels.parquet").to_pylist()
    assert (
        np.mean([rows[label["doc_id"]].kept == label["quality"] for label in labels])
        > 0.9
    )


def test_best_fit_packing(run, texts):
    pieces = run(queries.best_fit_packing)
    expected = []
    for doc_id, ids in enumerate(token_ids(queries.WORD_TOKENIZER_FILE, texts)):
        for piece, start in enumerate(range(0, len(ids) + 1, 4096)):
            piece_tokens = np.array([*ids, 1], "<u4")[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    assert [piece[:5] for piece in pieces] == expected
    lower_bound = math.ceil(sum(piece.length for piece in pieces) / 4096)
    assert brute_force.assert_contiguous_packing(pieces, 4096) <= lower_bound + 1


def test_warc_round_trip(spark, pages, tmp_path):
    rows = list(enumerate([*pages, pages[0], None, ""]))
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "'u' url"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    last_id_by_html = {page or "": page_id for page_id, page in rows}
    expected = []
    for page_id, page in rows:
        payload = (page or "").encode()
        original_id = last_id_by_html[page or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference))
    assert (
        sorted(map(tuple, queries.warc_round_trip(spark, str(tmp_path)).collect()))
        == expected
    )


def test_embedding_neighbours(run, folder):
    vectors = dict(enumerate(column(folder, "embeddings", "vec_id", "embedding")))
    query_ids = range(0, len(vectors), 50)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id, _ in brute_force.nearest(vectors, query_id, 5)
    }
    actual = {(row.query_id, row.vec_id) for row in run(queries.embedding_neighbours)}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_document_token_counts(run, texts):
    assert [row[1:] for row in run(queries.document_token_counts)] == [
        (len(text.encode()), len(ids), len(ids) > 2048)
        for ids, text in zip(token_ids(queries.WORD_TOKENIZER_FILE, texts), texts)
    ]
