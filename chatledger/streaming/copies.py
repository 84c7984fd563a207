"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def drop_duplicate_deliveries(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row; `keys` must include the watermarked column.

    On a stream, `dropDuplicates` has no map-side aggregation, so a burst of duplicates would all be
    sent to one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """
    return df.mapInArrow(_dedupe_batches, df.schema).dropDuplicates(keys)


def _dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()
