"""Read CSV exports whose files vary in schema and size.

Spark's CSV reader matches fields by position, and reads a file with quoted line breaks in a single
task. Exports come in several schemas and transcript sizes can be heavily skewed, so they are
scanned as text here. A small file is split into records by the task that reads it. A large file is
read in blocks by many tasks, and its records are reassembled from the lines.

The same rules apply at any size. The first line is the header, after any byte-order mark. Rows end
in LF or CRLF, and blank rows are skipped. A file with a quote that neither opens nor closes a field
has ambiguous record boundaries, so it yields no records and is reported as unreadable.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_and,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    first,
    floor,
    get,
    left,
    length,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StructField, StructType

from chatledger import vocabulary as words
from chatledger.functions.numbers import decimal_number
from chatledger.operators.timeline import (
    Timeline,
    latest_before,
    first_in_group,
    row_position,
    sum_before,
)
from chatledger.runtime import Scratch, exists
from chatledger.schemas import FLAG, REAL, SUMMARY_CSV, TRANSCRIPT_CSV
from chatledger.sources.dataset import ensure_parallelism
from chatledger.sources.files import TEXT_OPTIONS, list_scan_files, relative_file_path

EXPORT_SCHEMAS = {words.SUMMARIES: SUMMARY_CSV, words.TRANSCRIPTS: TRANSCRIPT_CSV}
FAMILIES = tuple(EXPORT_SCHEMAS)

# Sort keys that order records by file, then by position within the file.
SOURCE_ORDER = ("file_path", "block", "offset")

SMALL_FILE_BYTES = 4 << 20
LINES_PER_BLOCK = 20_000

_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\n]++)++'
_FIELD_AFTER_COMMA_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_VALID_CSV_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\r?\z"


class CsvReadResult(NamedTuple):
    """Data rows (source order columns, `header`, `text`) and the `file_path` of malformed files."""

    records: DataFrame
    unreadable: DataFrame


class ExportFiles(NamedTuple):
    """File `names`, and path-filtered readers for small (`texts`) and large (`lines`) files."""

    names: DataFrame
    texts: Callable[[Column], DataFrame]
    lines: Callable[[Column], DataFrame]

    @classmethod
    def in_folder(
        cls, scratch: Scratch, root: str, small_bytes: int = SMALL_FILE_BYTES
    ) -> Self:
        """Create a source from the two export family directories under `root`.

        Reads are materialized because small files are slow to open, and a second scan of a large
        file might be split differently.
        """
        spark = scratch.spark
        folders = [
            f"{root}/{family}"
            for family in FAMILIES
            if exists(spark, f"{root}/{family}")
        ]
        file_path = relative_file_path(spark, root).alias("file_path")
        is_small = col("_metadata.file_size") <= small_bytes

        def scan(file_format: str, **options: bool) -> DataFrame:
            return spark.read.options(**TEXT_OPTIONS, **options).load(
                folders, file_format
            )

        def read_small_files(path_filter: Column) -> DataFrame:
            small_files = scan("text", wholetext=True).filter(is_small)
            texts = small_files.select(file_path, col("value").alias("file_text"))
            return scratch.keep(texts.filter(path_filter))

        def read_large_files(path_filter: Column) -> DataFrame:
            block = col("_metadata.file_block_start").alias("block")
            large_files = scan("text").filter(~is_small)
            lines = large_files.select(
                file_path, block, col("value").alias("text")
            ).filter(path_filter)
            return scratch.keep(
                lines.withColumn("offset", monotonically_increasing_id())
            )

        return cls(
            list_scan_files(scan("binaryFile"), root),
            read_small_files,
            read_large_files,
        )

    @classmethod
    def in_table(cls, files: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> Self:
        """Create a source from a DataFrame of `file_path` and `file_text`."""
        is_small = octet_length("file_text") <= small_bytes
        lines = (
            files.filter(~is_small)
            .select(
                "file_path",
                posexplode(split("file_text", "\n")).alias("offset", "text"),
            )
            .withColumn("block", floor(col("offset") / LINES_PER_BLOCK))
        )
        return cls(
            files.select("file_path"),
            ensure_parallelism(files.filter(is_small)).where,
            lines.where,
        )

    def read(self, path_filter: Column) -> CsvReadResult:
        """Read the files that match `path_filter`."""
        records, unreadable = _split_records(self.texts(path_filter))
        if not (lines := self.lines(path_filter)).isEmpty():
            reassembled = _reassemble_records(lines)
            records = records.unionByName(reassembled.records)
            unreadable = unreadable.union(reassembled.unreadable)
        stripped_cols = {
            name: _strip_carriage_return(col(name)) for name in ("header", "text")
        }
        return CsvReadResult(
            records.withColumns(stripped_cols).filter(col("text") != ""), unreadable
        )

    def rows(self, family: str) -> DataFrame:
        """Return all typed data rows of an export family, with their source order columns."""
        return parse_records(
            self.read(in_family(family)).records, EXPORT_SCHEMAS[family]
        )


def in_family(family: str) -> Column:
    """Return whether `file_path` is under the family's directory."""
    return col("file_path").startswith(f"{family}/")


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Return the source order columns followed by the `schema` columns, matched by header name.

    Empty fields, columns missing from the file and unparseable numbers or booleans become null.
    """
    fields = regexp_extract_all(
        concat(lit(","), "text"), lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    names = split(replace("header", lit('"')), ",")
    return (
        records.withColumns({"names": names, "fields": fields})
        .select(*SOURCE_ORDER, *map(_extract_field_text, schema.names))
        .select(*SOURCE_ORDER, *map(_cast_field, schema))
    )


def _split_records(texts: DataFrame) -> CsvReadResult:
    text, header = col("file_text"), col("header")
    texts = texts.withColumn("file_text", _strip_bom(text))
    texts = texts.withColumns(
        {"header": substring_index(text, "\n", 1), "block": lit(0)}
    )
    is_valid_csv = header.rlike(_VALID_CSV_PATTERN) & text.rlike(_VALID_CSV_PATTERN)
    records = regexp_extract_all(
        substr(text, length(header) + 1), lit(_RECORD_PATTERN), 0
    )
    records = posexplode(records).alias("offset", "text")
    return CsvReadResult(
        texts.filter(is_valid_csv).select("file_path", "block", "header", records),
        texts.filter(~is_valid_csv).select("file_path"),
    )


def _reassemble_records(lines: DataFrame) -> CsvReadResult:
    """Move each file's header line into a column, and reassemble multiline records.

    A line with an odd number of quotes opens or closes a multiline quoted field. A line is thus a
    continuation if an odd number of such lines precede it, and the last of them starts its record.
    """
    position = struct("block", "offset")
    text = col("text")
    has_odd_quotes = (
        octet_length(text) - octet_length(replace(text, lit('"')))
    ) % 2 == 1
    annotated = Timeline(["file_path"], col("block"), ["offset"]).annotate(
        lines,
        line_no=row_position(),
        header=first_in_group(_strip_bom(text)),
        toggles_before=sum_before(has_odd_quotes),
        last_toggle=latest_before(when(has_odd_quotes, position)),
    )
    is_continuation = col("toggles_before") % 2 == 1
    is_data = col("line_no") > 1
    balanced_line = concat_ws(
        "",
        when(is_continuation, '"'),
        text,
        when(is_continuation != has_odd_quotes, '"'),
    )
    is_valid_line = (
        when(is_data, balanced_line).otherwise(col("header")).rlike(_VALID_CSV_PATTERN)
    )
    unreadable = (
        annotated.groupBy("file_path")
        .agg(
            (bool_and(is_valid_line) & (count_if(has_odd_quotes) % 2 == 0)).alias(
                "is_whole"
            )
        )
        .filter(~col("is_whole"))
        .select("file_path")
    )
    # Cast the join key to binary so that Spark reshuffles both sides and can split a skewed file.
    excluded = unreadable.select(col("file_path").cast("binary").alias("excluded"))
    readable = annotated.join(
        excluded, col("file_path").cast("binary") == col("excluded"), "anti"
    )
    record_start = when(is_continuation, col("last_toggle")).otherwise(position)
    record_lines = sort_array(collect_list(struct("line_no", "text")))
    records = (
        readable.filter(is_data)
        .groupBy(
            "file_path",
            record_start["block"].alias("block"),
            record_start["offset"].alias("offset"),
        )
        .agg(
            first("header").alias("header"),
            array_join(record_lines["text"], "\n").alias("text"),
        )
    )
    return CsvReadResult(records, unreadable)


def _strip_bom(text: Column) -> Column:
    return when(text.startswith("\ufeff"), ltrim(text, lit("\ufeff"))).otherwise(text)


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _extract_field_text(name: str) -> Column:
    field = get("fields", (array_position("names", name) - 1).cast("int"))
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    text = (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
    return text.alias(name)


def _cast_field(field: StructField) -> Column:
    text = col(field.name)
    if field.dataType == REAL:
        value = decimal_number(text)
    elif field.dataType == FLAG:
        value = when(lower(text) == "true", True).when(lower(text) == "false", False)
    else:
        value = text.try_cast(field.dataType)
    return value.alias(field.name)
