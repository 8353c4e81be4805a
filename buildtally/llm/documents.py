"""Corpus table readers and the document expressions shared by all operators."""

import os
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
)

# Treat null as an empty string and replace invalid UTF-8 bytes with U+FFFD.
TEXT = "make_valid_utf8(coalesce(text, ''))"

# Distinguishes documents even if ids are null or duplicated. Struct equality is null-safe for its fields.
DOCUMENT_KEY = f"named_struct('doc_id', doc_id, 'text_hash', xxhash64({TEXT}))"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a corpus table, repartitioning it to one partition per cluster core if it has fewer."""
    df = read_corpus_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table with at least one partition per core."""
    return read_repartitioned_table(spark, data_dir, "documents")


def write_order_index(df: DataFrame) -> Column:
    """Return a non-consecutive index that increases in the order the rows were written.

    Spark numbers the files of a sorted table in that order, but reads them in a different one. The index combines
    the task number, the file number within the task, and the row index. Rows without a file source keep their order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    task_index, file_index = (
        coalesce(
            regexp_extract(metadata["file_name"], pattern, 1).try_cast("bigint"), lit(0)
        )
        for pattern in (r"^part-(\d+)", r"-c(\d+)\.")
    )
    return shiftleft(task_index, 42) + shiftleft(file_index, 31) + metadata["row_index"]


def with_document_struct(docs: DataFrame, /, **expressions: str) -> DataFrame:
    """Select the named expressions and nest all input columns in a `document` struct to avoid name collisions."""
    return docs.selectExpr(
        *(f"{expr} AS {name}" for name, expr in expressions.items()),
        "struct(*) AS document",
    )


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
