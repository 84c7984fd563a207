"""Helpers for recursively scanning the files under a root directory."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substr, url_decode, when

from chatledger.runtime import qualify_path

# File names contain timestamps, and the checksummed local file system can't open names with colons.
TEXT_OPTIONS = {
    "recursiveFileLookup": "true",
    "lineSep": "\n",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def relative_file_path(
    spark: SparkSession, root: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return the file's path relative to `root`. Filters on it prune files without opening them."""
    prefix = qualify_path(spark, root).rstrip("/") + "/"
    encoded = substr(uri_col, lit(len(prefix) + 1))
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def list_scan_files(scan: DataFrame, root: str) -> DataFrame:
    """Return the `file_path` of a scan's input files, even empty ones, without opening them."""
    spark = scan.sparkSession
    listing = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", scan._jdf.inputFiles()
    )
    # Unlike a scan's URIs, the listed URIs include an empty authority.
    listing = listing.replace(":///", ":/")
    uris = spark.createDataFrame(
        pa.table({"uri": pa.array(listing.splitlines(), pa.string())})
    )
    return uris.select(relative_file_path(spark, root, "uri").alias("file_path"))
