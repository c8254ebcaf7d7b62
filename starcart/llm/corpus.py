"""Read corpus tables from a data directory and assign documents to holdout folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.sources.datasets import repartition_small_input, table_path

_TEXT_BYTES_PER_TASK = 512 * 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings`, `pages` or `conversations`."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_if_small(texts: DataFrame) -> DataFrame:
    """Repartition a small text input that Spark would read in one task; return larger inputs unchanged."""
    return repartition_small_input(texts, _TEXT_BYTES_PER_TASK)


def in_fold(fold: int, n_folds: int, id_col: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the ID as a string, modulo `n_folds`, equals `fold`. False for a null ID."""
    return (F.crc32(F.col(id_col).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
