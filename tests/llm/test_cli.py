"""CLI tests. The pages and the email address are synthetic."""

import pytest

from chatledger.llm.cli import main
from chatledger.llm.queries import BYTE_RANKS_FILE, WORD_TOKENIZER_FILE
from chatledger.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import make_documents_df


@pytest.fixture
def chain(spark, tmp_path):
    """Run commands in sequence, each on the previous output, and return the final rows."""

    def run_commands(df, *commands):
        paths = [str(tmp_path / str(step)) for step in range(len(commands) + 1)]
        df.write.parquet(paths[0])
        for (name, *options), source, target in zip(commands, paths, paths[1:]):
            main([name, source, target, *options])
        return spark.read.parquet(paths[-1]).collect()

    return run_commands


def test_archive_to_decode_pipeline_returns_masked_text(spark, chain):
    page = (1, "https://example.org/", "<article><p>Write to jo@mail.example</article>")
    ranks_args = ["--ranks", resolve_tokenizer_path(BYTE_RANKS_FILE)]
    (row,) = chain(
        spark.createDataFrame([page], "page_id long, url string, html string"),
        ["archive"],
        ["salvage"],
        ["extract", "--column", "payload"],
        ["mask"],
        ["encode", *ranks_args],
        ["decode", *ranks_args],
    )
    assert (row.page_id, bytes(row.decoded)) == (1, b"Write to [EMAIL]")


def test_options_are_passed_to_operator(spark, chain):
    command = [
        "pack",
        "--tokenizer",
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        "--capacity",
        "6",
    ]
    rows = chain(make_documents_df(spark, ["a b c", "a b c", "a", "a"]), command)
    assert [sorted(row.lengths) for row in rows] == [[2, 4], [2, 4]]


def test_fails_fast_if_target_exists(spark, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        main(["dedupe", str(tmp_path / "absent"), str(tmp_path)])
