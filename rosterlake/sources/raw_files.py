"""Readers that convert raw CSV and JSON files to the upload and request log schemas.

A file's id is a hash of its path, modification time and length, so an overwritten file is
treated as a new upload or request.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    substr,
    xxhash64,
)

from rosterlake.operators.joins import lookup
from rosterlake.runtime import create_small_df, spooled
from rosterlake.sources.folders import Folder

FILES_PER_BATCH = 1000


def scan_files(spark: SparkSession, patterns: str | list[str]) -> DataFrame:
    """Return the path, modified_at, length and file_id of non-empty files without opening them."""
    files = spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)
    metadata = files.select(
        *(col.alias(name) for name, col in _file_metadata_columns().items())
    )
    return metadata.withColumn("file_id", _file_id())


def list_files(folder: Folder) -> DataFrame:
    """Like `scan_files` for a folder, but include empty files and add a relative `file_name`."""
    empty_files = _empty_files(folder.spark, folder.pattern).withColumn(
        "file_id", _file_id()
    )
    files = scan_files(folder.spark, folder.pattern).unionByName(empty_files)
    return files.withColumn("file_name", substr("path", lit(len(folder.uri) + 2)))


def batches_of_new_files(
    folder: Folder, filter_unprocessed: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield unprocessed `list_files` rows, oldest first, in batches of up to `FILES_PER_BATCH`."""
    with spooled(filter_unprocessed(list_files(folder))) as files:
        sort_key, remaining = struct("modified_at", "file_id"), files
        while batch := remaining.orderBy(sort_key).take(FILES_PER_BATCH):
            batch_df = create_small_df(
                folder.spark, [row.asDict() for row in batch], files.schema
            )
            yield batch_df
            remaining = files.filter(sort_key > batch_df.agg(F.max(sort_key)).scalar())


def collect_paths(files: DataFrame) -> list[str]:
    """Collect the paths of one batch of files to the driver."""
    paths = [row.path for row in files.select("path").take(FILES_PER_BATCH + 1)]
    if len(paths) > FILES_PER_BATCH:
        raise ValueError(f"a batch may have at most {FILES_PER_BATCH} files")
    return paths


def scanned_file_id() -> Column:
    """Return the `file_id` of each row's source file."""
    return _file_id(**_file_metadata_columns())


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each text `line` with its `file_id`, input `split` and `order` within the split."""
    reader = spark.read.option("recursiveFileLookup", True)
    return reader.text([Folder(spark, path).pattern for path in paths]).select(
        scanned_file_id().alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("order"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Convert materialized `read_lines` output to file_id, line_no and line without a full sort.

    `order` is consecutive within a split, so only one offset per split needs to be computed.
    """
    window = Window.partitionBy("file_id").orderBy("split")
    offsets = (
        lines.groupBy("file_id", "split")
        .agg(count("*").alias("size"), F.max("order").alias("last"))
        .select(
            "file_id",
            "split",
            (F.sum("size").over(window) - F.col("last")).alias("offset"),
        )
    )
    return lookup(lines, offsets, ["file_id", "split"], "inner").select(
        "file_id", (F.col("order") + F.col("offset")).alias("line_no"), "line"
    )


def read_request_bodies(
    spark: SparkSession, patterns: str | list[str], caller: str | None = None
) -> DataFrame:
    """Read one insert request per JSON file. A zero-byte file is a request with an empty body."""
    text_df = spark.read.text(patterns, wholetext=True, recursiveFileLookup=True)
    bodies = text_df.withColumns(_file_metadata_columns()).unionByName(
        _empty_files(spark, patterns).withColumn("value", lit(""))
    )
    return bodies.select(
        _file_id().alias("request_id"),
        F.col("modified_at").alias("received_at"),
        lit(caller).cast("string").alias("caller"),
        F.col("value").alias("body"),
    )


def _empty_files(spark: SparkSession, patterns: str | list[str]) -> DataFrame:
    """Look up each zero-byte file's metadata, since Spark lists these files but returns no rows."""
    scan = scan_files(spark, patterns)
    input_paths = [
        {"path": unquote(uri).replace(":///", ":/", 1)} for uri in scan.inputFiles()
    ]
    unmatched = create_small_df(spark, input_paths, "path string").join(
        scan, "path", "left_anti"
    )
    files = [Folder(spark, path) for (path,) in unmatched.collect()]
    metadata = [
        {"path": file.path, "modified_at": file.modified_at(), "length": 0}
        for file in files
        if file.size() == 0
    ]
    return create_small_df(
        spark, metadata, "path string, modified_at timestamp_ntz, length bigint"
    )


def _file_metadata_columns() -> dict[str, Column]:
    """Return file metadata columns. `modified_at` is naive UTC in any session time zone."""
    return {
        "path": expr("url_decode(replace(_metadata.file_path, '+', '%2B'))"),
        "modified_at": expr(
            "TIMESTAMP_NTZ '1970-01-01' + "
            "unix_micros(_metadata.file_modification_time) * INTERVAL 1 MICROSECOND"
        ),
        "length": F.col("_metadata.file_size"),
    }


def _file_id(
    path: Column | str = "path",
    modified_at: Column | str = "modified_at",
    length: Column | str = "length",
) -> Column:
    return xxhash64(path, modified_at, length)
