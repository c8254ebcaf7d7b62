"""Consecutive row numbering without a single-partition window."""

from __future__ import annotations

import itertools
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.sources.files import count_input_files
from starcart.sources.scratch import materialize


def with_row_numbers(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers from `start`, following the input's sort order if any."""
    return with_file_order_row_numbers(materialize(df), output_col, start)


def with_file_order_row_numbers(
    parquet_df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Number rows like `with_row_numbers`, for a DataFrame read from the Parquet files of a single write.

    Each row's index within its file is offset by the row count of all preceding files. The numbers depend
    only on the files, so a task retried after executor loss assigns the same ones, which partition-based
    ids do not guarantee. Rows are not shuffled, and only one count per file is collected.
    """
    row_number = F.col("_metadata.row_index") + start
    if count_input_files(parquet_df) <= 1:
        return parquet_df.select(row_number.alias(output_col), "*")

    indexed_df = parquet_df.select(
        row_number.alias(output_col), "*", F.col("_metadata.file_name").alias("_file")
    )
    row_counts = dict(indexed_df.groupBy("_file").count().collect())
    files = sorted(row_counts, key=_part_file_sort_key)
    offsets = [0, *itertools.accumulate(row_counts[file] for file in files)][:-1]
    offsets_df = parquet_df.sparkSession.createDataFrame(
        pa.table(
            {
                "_file": pa.array(files, pa.string()),
                "_offset": pa.array(offsets, pa.int64()),
            }
        )
    )
    numbered_df = indexed_df.join(offsets_df, "_file").withColumn(
        output_col, F.col(output_col) + F.col("_offset")
    )
    return numbered_df.drop("_file", "_offset")


def _part_file_sort_key(file_name: str) -> list[int]:
    """Return a key that sorts `part-<task>-<job id>-c<file>` by task and file, even if numbers exceed their zero padding."""
    return [int(digits) for digits in re.findall(r"\d+", file_name)]
