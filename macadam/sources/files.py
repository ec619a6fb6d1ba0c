"""Utilities for unpacking raw files archived as table rows and listing the files in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    replace,
    substr,
    url_decode,
    url_encode,
)

from macadam.session import get_shuffle_partitions

# Spark generates its own output file names, so the original name is stored in the partition directory
# name. The marker prevents partition type inference from reading a name such as `001` as a number.
_ARCHIVE_NAME_DIR = "archived_as"
_ARCHIVE_NAME_MARKER = "@"


def unpack_files(archive_df: DataFrame, path: str) -> str:
    """Write each ``(file_name, file_text)`` row as a UTF-8 file under a new directory and return its path.

    The readers in this package report these files under their original names. A missing trailing
    newline is added, and empty text produces no file; neither affects the lines that are read back.
    """
    partition_col = concat(lit(_ARCHIVE_NAME_MARKER), url_encode("file_name")).alias(
        _ARCHIVE_NAME_DIR
    )
    text = expr(
        r"if(endswith(file_text, '\n'), left(file_text, length(file_text) - 1), file_text)"
    )
    num_partitions = get_shuffle_partitions(archive_df.sparkSession)
    files_df = (
        archive_df.filter("file_text != ''")
        .repartition(num_partitions, "file_name")
        .select(partition_col, text.alias("value"))
    )
    files_df.write.partitionBy(_ARCHIVE_NAME_DIR).text(path)
    return path


def file_name(scan_df: DataFrame) -> Column:
    """Return a column with the source file name of each row in a file scan."""
    if _ARCHIVE_NAME_DIR in scan_df.columns:
        encoded_name = substr(_ARCHIVE_NAME_DIR, lit(len(_ARCHIVE_NAME_MARKER) + 1))
    else:
        encoded_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return url_decode(encoded_name).alias("file_name")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct ``file_name`` values at a path without reading the file contents."""
    scan_df = spark.read.format("binaryFile").load(path)
    return scan_df.select(file_name(scan_df)).distinct()
