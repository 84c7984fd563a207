import numpy as np
import pytest
from pyspark.sql.functions import col

from chatledger.llm import sketches
from chatledger.llm.quality import COUNT_COLUMNS, assess_quality, filter_quality
from tests.llm.brute_force import quality_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
    words,
)


def make_corpus_df(spark, texts, sources=None, ids=None):
    sources = sources or [None] * len(texts)
    return make_documents_df(
        spark, texts, ids, lang=[source and "en" for source in sources], source=sources
    )


def test_merged_sketches_match_global_sketch_and_meet_error_bound(spark):
    values = np.random.default_rng(0).lognormal(0, 2, 4001)
    values_df = spark.createDataFrame(
        [(i % 7, value) for i, value in enumerate(values.tolist())]
    )
    merged_df = sketches.merge_sketches(
        sketches.build_sketches(values_df, ["_1"], col("_2")), []
    )
    assert sorted(merged_df.collect()) == sorted(
        sketches.build_sketches(values_df, [], col("_2")).collect()
    )
    count, *estimates = sketches.estimate_quantiles(
        merged_df, [], low=0.1, median=0.5, high=0.99
    ).head()
    assert count == 4001
    expected = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert estimates == pytest.approx(expected, rel=sketches.RELATIVE_ERROR)


def test_counts_and_base_rules_match_brute_force(spark):
    repeated_words = words(1, 15) + ["between"] + words(1, 15)
    texts = [" ".join(words(seed, 10 + 3 * seed, vocabulary=2)) for seed in range(25)]
    texts += [
        " ".join(doc_words) for doc_words in (words(2, 19), words(2, 20), ["a"] * 9)
    ]
    texts.append(" ".join(words(3, 20_000) * 3))
    texts += [" ".join(repeated_words + words(4, num_extra)) for num_extra in (68, 69)]
    texts += ["a\n\n \n \na\na \na\r\n#*$%&|<>[]^", *EDGE_CASE_TEXTS]
    quality_df = assess_quality(make_corpus_df(spark, texts))
    rows = quality_df.orderBy("doc_id").select(*COUNT_COLUMNS, "base_failed").collect()
    assert list(map(tuple, rows)) == list(map(quality_counts, texts))
    assert [row.base_failed for row in rows[25:31]] == [
        True,
        False,
        True,
        True,
        True,
        False,
    ]
    assert quality_df.where("base_failed AND kept").count() == 0


def test_quality_thresholds_adapt_to_each_source(spark):
    def make_table_text(seed):
        return generate_text(seed, 150).replace(" ", " | ")

    texts = [generate_text(seed, 20 + 7 * seed) for seed in range(200)] + list(
        map(make_table_text, range(60))
    )
    sources = ["news"] * 200 + ["tables"] * 60
    boilerplate = "continue reading this story in our newsletter"
    outliers = {
        (make_table_text(99), "news"): "symbol_share",
        (make_table_text(99), "rare source"): "symbol_share",
        (generate_text(1, 900).upper(), "news"): "capital_share",
        (generate_text(2, 900, syllables=(7, 9)), "news"): "word_length",
        (" ".join(map(str, range(10_000, 10_900))), "news"): "letter_share",
        (
            generate_text(3, 600).replace("\n", f"\n{boilerplate}\n"),
            "news",
        ): "duplicate_line_share",
    }
    texts += [text for text, _ in outliers]
    sources += [source for _, source in outliers]
    rows = (
        assess_quality(make_corpus_df(spark, texts, sources))
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.kept for row in rows[:260])
    assert not any(row.kept for row in rows[260:])
    assert all(
        rule in row.failed_rules for row, rule in zip(rows[260:], outliers.values())
    )


def test_filters_rows_independently_of_ids_without_python_udfs(
    spark, scratch, monkeypatch
):
    staged_dfs, original_keep = [], type(scratch).keep
    monkeypatch.setattr(
        type(scratch),
        "keep",
        lambda self, df: staged_dfs.append(df) or original_keep(self, df),
    )
    valid_text = generate_text(1, 100)
    docs_df = make_corpus_df(
        spark,
        [valid_text, valid_text, "too short", None, valid_text],
        ids=[1, 1, 1, None, None],
    )
    docs_df = add_conflicting_columns(docs_df, "kept", "n_words")
    filtered_df = filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [row.text for row in filtered_df.collect()] == [valid_text] * 3
    assert conflicting_columns_preserved(filtered_df.collect())
    for plan in (
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*staged_dfs, filtered_df]
    ):
        assert not any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))


def test_empty_input_returns_no_rows(spark):
    assert filter_quality(make_corpus_df(spark, [])).collect() == []
