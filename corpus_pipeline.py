"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`. Its output is materialized as Parquet in the shared
directory and read back by the next stage, so losing an executor only affects the running stage.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, struct

from chatledger.llm.near_duplicates import drop_near_duplicates
from chatledger.llm.packing import tokenize_and_split, pack
from chatledger.llm.pii import mask_pii
from chatledger.llm.quality import filter_quality
from chatledger.llm.queries import WORD_TOKENIZER_FILE, read_table
from chatledger.llm.substrings import remove_repeated_spans
from chatledger.llm.tokenizing import resolve_tokenizer_path
from chatledger.runtime import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return filter_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove remaining duplicate spans of 35 or more words and drop documents this leaves empty."""
    deduped_df = remove_repeated_spans(_wrap_documents(docs))
    is_modified = col("n_removed") > 0
    return _unwrap_documents(deduped_df.filter(~is_modified | col("text").rlike(r"\S")))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII (addresses, numbers and secrets) with placeholders."""
    return _unwrap_documents(mask_pii(_wrap_documents(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return chunks with their token ids and positions, for `assemble_sequences` to concatenate."""
    chunks = tokenize_and_split(docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    return pack(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        # Packing materializes the chunks its result reads, so intermediate tables can be deleted.
        return final_stage(spark, docs, sf_dir)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside `text` so operators cannot overwrite input columns."""
    return docs.select(struct("*").alias("document"), "text")


def _unwrap_documents(rows: DataFrame) -> DataFrame:
    """Restore the original columns with the updated text, recomputing `n_chars` if present."""
    document = col("document").withField("text", col("text"))
    schema = rows.schema["document"].dataType
    if "n_chars" in schema.names:
        length = coalesce(
            F.length("text").cast(schema["n_chars"].dataType), "document.n_chars"
        )
        document = document.withField("n_chars", length)
    return rows.select(document.alias("document")).select("document.*")
