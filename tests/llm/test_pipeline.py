import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from chatledger.llm.queries import WORD_TOKENIZER_FILE
from chatledger.llm.tokenizing import resolve_tokenizer_path
from tests.llm.brute_force import assert_contiguous_packing
from tests.llm.corpora import (
    conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    clean_docs = {doc_id: generate_text(doc_id, 200) for doc_id in range(30)} | {
        30: generate_text(30, 9000)
    }
    passage_a = generate_text(100, 60)
    passage_b = generate_text(101, 60)
    dirty_docs = [
        (40, None),
        (41, generate_text(41, 200).replace(" ", "$$ ")),
        (0, clean_docs[0]),
        (None, clean_docs[1]),
        (42, clean_docs[2] + " tail"),
        (43, f"{generate_text(43, 200)}\n{passage_a}"),
        (44, f"{passage_b}\n{generate_text(44, 200)}"),
        (45, f"{passage_a}\n{passage_b}"),
        # The email address is synthetic.
        (46, f"{generate_text(46, 200)} jo@mail.example"),
    ]
    ids, texts = zip(*clean_docs.items(), *dirty_docs)
    docs_df = make_documents_df(
        spark, texts, ids, lang=[None] * len(ids), source=["web"] * len(ids)
    )
    docs_df = docs_df.withColumn("n_chars", length("text"))
    docs_df = add_conflicting_columns(docs_df, "n_removed", "pii_spans", "document")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs_df, folder):
            stage_inputs.append(docs_df.collect())
            return stage(spark, docs_df, folder)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())

    assert [len(rows) for rows in stage_inputs] == [40, 38, 35, 34, 34]
    assert all(
        list(rows[0].asDict()) == docs_df.columns
        and conflicting_columns_preserved(rows)
        for rows in stage_inputs
    )
    expected = clean_docs | {
        43: generate_text(43, 200) + "\n",
        44: "\n" + generate_text(44, 200),
    }
    expected[46] = generate_text(46, 200) + " [EMAIL]"
    assert {row.doc_id: row.text for row in stage_inputs[-1]} == expected
    assert all(
        row.n_chars == len(row.text) and row.n_removed == "mine"
        for row in stage_inputs[-1]
    )

    encode = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE)).encode
    expected_tokens = [
        token_id
        for _, text in sorted(expected.items())
        for token_id in (*encode(text).ids, 1)
    ]
    assert (
        np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        == expected_tokens
    )
    assert_contiguous_packing(pieces, 4096)
