"""Queries that take `(spark, data_dir)` and run one operator over a full table in that directory.

Results contain digests instead of texts and ids, so that runs are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    substring_index,
    transform,
)

from chatledger.llm import (
    byte_bpe,
    html_text,
    near_duplicates,
    neighbours,
    packing,
    pii,
    quality,
    substrings,
    token_counts,
    warc,
)
from chatledger.llm.staging import materialize_lookup, sanitize_text
from chatledger.llm.tokenizing import resolve_tokenizer_path
from chatledger.runtime import Scratch
from chatledger.sources.dataset import ensure_parallelism

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return ensure_parallelism(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans; return word counts and a hash of each deduplicated text."""
    deduped_df = substrings.remove_repeated_spans(
        read_table(spark, data_dir, "documents")
    )
    deduped_df = deduped_df.withColumn(
        "kept", regexp_extract_all(sanitize_text("text"), lit(r"\S+"), 0)
    )
    return deduped_df.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label near-duplicate clusters by their minimum `doc_id` and flag that document as kept."""
    labelled_df = near_duplicates.label_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    is_canonical = col("doc_id").eqNullSafe(col("class_id"))
    return labelled_df.select(
        "doc_id", "class_id", "class_size", is_canonical.alias("kept")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source thresholds."""
    quality_df = quality.assess_quality(read_table(spark, data_dir, "documents"))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", failed_rules
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII counts and spans for each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to byte-level BPE token ids and decode it back."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))
    encoded_df = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode(encoded_df, ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document, or chunk of a long one, a position in a 4,096-token sequence."""
    docs = read_table(spark, data_dir, "documents")
    chunks_df = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and read back each record's metadata."""
    result_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        archive_dir = scratch.path("archives")
        warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
        entries = warc.read_archives(spark, archive_dir)
        entries = entries.withColumn("size", octet_length("payload").cast("long"))
        entries = entries.drop("payload", "headers")
        records, metrics = result_scratch.keep_and_measure(
            entries, gaps=count("damage")
        )
    if metrics["gaps"]:
        raise OSError(
            f"the archives just written have {metrics['gaps']} damaged ranges"
        )

    referenced_ids = records.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    originals = records.join(referenced_ids, "record_id", "left_semi").select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        col("size").alias("payload_bytes"),
    )
    is_revisit = col("record_type") == "revisit"
    revisits = records.filter(is_revisit).join(
        materialize_lookup(result_scratch, originals.distinct(), 96),
        "refers_to_record",
        "left",
    )
    responses = records.filter(~is_revisit).withColumn("payload_bytes", col("size"))
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of `query_every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_every == 0)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, limit: int = 2048
) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over the context length `limit`."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = token_counts.count_tokens(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
