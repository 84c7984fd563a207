"""Tests for reading and writing text and CSV files. All file content is synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from chatledger import vocabulary as words
from chatledger.jobs import compaction
from chatledger.schemas import (
    EXPORT_FILE,
    LOG_LINE,
    NUMBERED_TRANSCRIPT_CSV,
    SUMMARY_CSV,
    TRANSCRIPT_CSV,
)
from chatledger.sinks import tables
from chatledger.sources.archive import read_log_files, unpack
from chatledger.sources.exports import (
    FAMILIES,
    SOURCE_ORDER,
    ExportFiles,
    parse_records,
)
from tests.compare import assert_same_rows, rows_of
from tests.made_up import (
    EDGE_CASE_TEXTS,
    log_timestamp,
    read_csv_files,
    make_csv_text,
    make_df,
    snapshot_files,
    write_files,
)

SUMMARY_FILE = f"{words.SUMMARIES}/analytic_record_Café 100%+/1_{log_timestamp(0)}"
TRANSCRIPT_FILE = (
    f"{words.TRANSCRIPTS}/conversation_record_Café 100%+/1_{log_timestamp(0)}"
)


def random_texts(count):
    rng = random.Random(0)
    generated = [
        "".join(rng.choices('a ,"\\\n\r#\té', k=rng.randint(1, 8)))
        for _ in range(count)
    ]
    return [*EDGE_CASE_TEXTS, *generated]


def make_transcript_csv(key, texts):
    rows = [{"record_lookup_key": key, "customer": text} for text in texts]
    return make_csv_text(TRANSCRIPT_CSV.names, rows)


def make_summary_csv(*keys):
    return make_csv_text(
        SUMMARY_CSV.names, [{"record_key": key, "escalated": True} for key in keys]
    )


def test_read_log_files_reads_only_json_files_three_directories_deep(spark, tmp_path):
    files = {
        "2024/03/10/12:00:00_12:59:59 S0+.json": "first\n\nthird",
        "2024/03/10/13.json.tmp": ["stray"],
        "2024/03/10/retry/13.json": ["too deep"],
        "2024/03/10.json": ["too shallow"],
    }
    lines_df = read_log_files(spark, write_files(tmp_path / "log root", files) + "/")
    assert_same_rows(
        lines_df, [(next(iter(files)), text) for text in ("first", "", "third")]
    )


def test_unpack_splits_long_files_and_prevents_path_traversal(spark, tmp_path):
    rows = [
        ("a/b/c/long.json", line_number, str(line_number))
        for line_number in range(1, 6)
    ]
    rows += [("../../up/_hidden.json", 1, "kept"), ("/a//b.json", 1, "kept too")]
    root = tmp_path / "deep" / "down" / "café logs+"
    unpack(make_df(spark, rows, LOG_LINE), str(root), lines_per_file=2)
    assert (root / "a/b/c/long.json").read_text() == "1\n2\n"
    assert len(snapshot_files(root)) == len(snapshot_files(tmp_path)) == 5
    assert_same_rows(
        read_log_files(spark, f"file://{root}"), [row[::2] for row in rows]
    )


def test_large_export_records_stay_intact_across_input_splits(
    scratch, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "997",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    texts = [*random_texts(400), "page\n" * 1_000]
    root = write_files(tmp_path, {TRANSCRIPT_FILE: make_transcript_csv("k", texts)})
    files = ExportFiles.in_folder(scratch, root, small_bytes=1_000)
    assert files.lines(lit(True)).select("block").distinct().count() > 10
    records_df = files.rows(words.TRANSCRIPTS).orderBy(*SOURCE_ORDER)
    assert rows_of(records_df.select("file_path", "customer")) == [
        (TRANSCRIPT_FILE, t) for t in texts
    ]


@pytest.mark.parametrize("small_bytes", [0, 1_000])
def test_fields_are_matched_by_header_name(spark, monkeypatch, small_bytes):
    monkeypatch.setattr("chatledger.sources.exports.LINES_PER_BLOCK", 2)
    text = 'csat,note,"record_key",escalated,sentiment_score,ext_shopper_id\n'
    text += '5,"a\nb",k,True,1e-3,007\nmany,,"",yes,NaN, \n'
    rows = [
        (SUMMARY_FILE, text),
        (f"{words.SUMMARIES}/", ""),
        (f"{words.SUMMARIES}/h", "csat\n"),
    ]
    files = ExportFiles.in_table(make_df(spark, rows, EXPORT_FILE), small_bytes)
    assert_same_rows(
        files.rows(words.SUMMARIES).select(SUMMARY_CSV.names),
        [
            ("k", None, None, None, True, None, None, 5, 0.001, "007"),
            (*[None] * 9, " "),
        ],
    )


@pytest.mark.parametrize("small_bytes", [0, 1_000])
@pytest.mark.parametrize("stored_in", ["folder", "table"])
def test_csv_edge_cases_parse_consistently_across_size_thresholds(
    spark, scratch, tmp_path, stored_in, small_bytes
):
    readable = {
        "marked": '\ufeff"record_key",origin\nk1,a\n',
        "crlf": 'record_key,origin\r\nk2,b\r\n\r\nk3,"c\r\n""\n"\r\nk4,d',
    }
    unreadable = {
        "bare quote": 'record_key,origin\nx,a\nx,5" tv\nx,c\n',
        "two bare quotes": 'record_key,origin\nx,5" tv\nx,7" tv\n',
        "cut short": 'record_key,origin\nx,"a\n',
        "text after a quote": 'record_key,origin\nx,"a"b\n',
        "broken header": '"record\nkey",origin\nx,a\n',
    }
    contents = {
        f"{words.SUMMARIES}/{name}": text
        for name, text in (readable | unreadable).items()
    }
    if stored_in == "folder":
        files = ExportFiles.in_folder(
            scratch, write_files(tmp_path, contents), small_bytes
        )
    else:
        files = ExportFiles.in_table(
            make_df(spark, contents.items(), EXPORT_FILE), small_bytes
        )
    result = files.read(lit(True))
    assert_same_rows(
        parse_records(result.records, SUMMARY_CSV).select("record_key", "origin"),
        [("k1", "a"), ("k2", "b"), ("k3", 'c\r\n"\n'), ("k4", "d")],
    )
    assert_same_rows(
        result.unreadable, [(f"{words.SUMMARIES}/{name}",) for name in unreadable]
    )


def test_empty_files_are_listed_and_unreadable_files_are_reported(
    spark, scratch, tmp_path
):
    contents = {SUMMARY_FILE: 'record_key\n5" tv\n', TRANSCRIPT_FILE: ""}
    root = write_files(tmp_path / "a folder", contents)
    files = ExportFiles.in_folder(scratch, root)
    assert_same_rows(files.names, [(name,) for name in contents])
    compaction.compact(files, "2024", root)
    unreadable_df = spark.read.parquet(f"{root}/{compaction.UNREADABLE_EXPORTS}")
    assert_same_rows(unreadable_df.select("file_path"), [(SUMMARY_FILE,)])


def test_compaction_by_full_key_reads_only_its_partition_and_matching_legacy_files(
    scratch, tmp_path
):
    key, contents = f"a/b_{log_timestamp(0)}", {}
    for export_type, text in zip(
        FAMILIES, (make_summary_csv(key, "other"), make_transcript_csv(key, "a"))
    ):
        names = ["period=2024-03-10/load=1/part-0.csv", f"older_{key}"]
        names += ["period=2024-03-11/load=1/part-0.csv", "older_of_another_name"]
        contents |= {f"{export_type}/{name}": text for name in names}
    root = write_files(tmp_path, contents)
    batches = compaction.compact_by_key(
        scratch, ExportFiles.in_folder(scratch, root), key, root
    )
    assert [
        sum(len(file) - 1 for file in read_csv_files(batch)) for batch in batches
    ] == [2, 2]


def test_export_preserves_line_text_and_order_across_files(spark, outputs, monkeypatch):
    monkeypatch.setattr(tables, "LINES_KEPT_TOGETHER", 50)
    key = f"s_{log_timestamp(0)}"
    texts = random_texts(400)
    lines = [
        {
            "record_lookup_key": key,
            "turn_index": turn,
            "customer": text,
            "fallback_trigger": False,
        }
        for turn, text in enumerate(texts, start=1)
    ]
    export = outputs.transcript_export
    export.append(make_df(spark, lines[::-1], NUMBERED_TRANSCRIPT_CSV), "load")

    files = read_csv_files(export.path)
    assert len(files) > 1
    assert all(file[0] == TRANSCRIPT_CSV.names for file in files)
    written_rows = [row for file in files for row in file[1:]]
    assert written_rows == [[key, "", text, *[""] * 5, "False", ""] for text in texts]
    assert_same_rows(
        export.read().select("turn_index", "customer"), enumerate(texts, start=1)
    )


@pytest.fixture
def export_root(tmp_path):
    files = {
        SUMMARY_FILE: make_summary_csv("first", "first"),
        f"{words.SUMMARIES}/analytic_records_z_{log_timestamp(0)}": make_summary_csv(
            "last"
        ),
        f"{words.SUMMARIES}/analytic_record_old_2023-01-01": make_summary_csv("old"),
        TRANSCRIPT_FILE: make_transcript_csv("first", EDGE_CASE_TEXTS),
        f"{words.TRANSCRIPTS}/conversation_record_z_{log_timestamp(0)}": make_transcript_csv(
            "last", "ba"
        ),
        "analytics_batch_2024-03-10": make_summary_csv("an earlier batch"),
    }
    return write_files(tmp_path, files)


def test_compaction_preserves_source_order_and_overwrites_batch_on_rerun(
    scratch, export_root
):
    source_files = snapshot_files(export_root)
    for _ in range(2):
        files = ExportFiles.in_folder(scratch, export_root)
        batches = compaction.compact(files, "2024-03", export_root)
    assert batches.summaries == f"{export_root}/analytics_batch_2024-03"
    summaries, lines = (
        [row for file in read_csv_files(batch) for row in file[1:]] for batch in batches
    )
    assert [row[0] for row in summaries] == ["first", "first", "last"]
    assert {row[4] for row in summaries} == {"True"}
    assert [row[2] for row in lines] == [*EDGE_CASE_TEXTS, "b", "a"]
    assert source_files.items() <= snapshot_files(export_root).items()


@pytest.mark.parametrize("pattern", ["2023", "2024-0.", "analytic", ""])
def test_compaction_writes_nothing_unless_both_export_types_match(
    scratch, export_root, pattern
):
    before = snapshot_files(export_root)
    with pytest.raises(compaction.NothingToCompactError):
        compaction.compact(
            ExportFiles.in_folder(scratch, export_root), pattern, export_root
        )
    assert snapshot_files(export_root) == before


def test_compaction_raises_when_export_directories_are_missing(scratch, tmp_path):
    with pytest.raises(compaction.NothingToCompactError):
        compaction.compact(
            ExportFiles.in_folder(scratch, str(tmp_path)), "2024", str(tmp_path)
        )


def test_compaction_escapes_pattern_slash_in_output_directory_name(
    scratch, export_root
):
    batches = compaction.compact(
        ExportFiles.in_folder(scratch, export_root), "/1_", export_root
    )
    assert batches.transcripts == f"{export_root}/conversations_batch_%2F1_"
    assert len(read_csv_files(batches.transcripts)[0]) == 1 + len(EDGE_CASE_TEXTS)


def test_compaction_by_key(scratch, export_root):
    files = ExportFiles.in_folder(scratch, export_root)
    batches = compaction.compact_by_key(scratch, files, "last", export_root)
    assert [row[2] for row in read_csv_files(batches.transcripts)[0][1:]] == ["b", "a"]
    with pytest.raises(compaction.NothingToCompactError):
        compaction.compact_by_key(scratch, files, "old", export_root)
