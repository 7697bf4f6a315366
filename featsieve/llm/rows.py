"""Reading a table's text column and running Python over it in small Arrow slices."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featsieve.session import work_dir

SLICE_ROWS = 256
BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer definition in text form; see ``tokenizer_content``."""
    return tokenizer_content(name, folder).decode()


def tokenizer_content(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's file, read on the driver and shipped to the executors.

    The folder defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files or set TOKENIZER_DIR")
    with open(os.path.join(folder, name), "rb") as f:
        return f.read()


def map_slices(df: DataFrame, schema: str, start: Callable[[], Callable[..., dict]]) -> DataFrame:
    """Map every partition in slices of a few hundred rows, so memory follows the slice, not
    the partition.

    ``start()`` runs once per task and returns the function for the slices. That one takes a
    list of values per input column and returns a dict of output columns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, kinds = None, None
        for batch in batches:
            step = step or start()
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                out = step(*(c.to_pylist() for c in part.columns))
                kinds = kinds or arrow
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in kinds], schema=kinds)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))
    return df.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, start: Callable[[], Callable[[list[str]], list[bool]]], text_col: str = "text") -> DataFrame:
    """The rows whose text passes, with all their columns and in one pass without a shuffle.

    ``start()`` runs once per task and returns the function that decides on a list of texts; a
    null text is passed to it as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = None
        for batch in batches:
            passes = passes or start()
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                yield part.filter(pa.array(passes([t or "" for t in part.column(text_col).to_pylist()]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def without_rows(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the ids in ``dropped``. Up to a million ids are sent to every executor,
    so that no text is shuffled; more are joined."""
    dropped = dropped.select(id_col).checkpoint()
    return docs.join(F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped, id_col, "left_anti").select(docs.columns)


def without_found(docs: DataFrame, find: Callable[[DataFrame], DataFrame], id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ids ``find`` returns (column doc_id).

    Where ids repeat or are missing, rows are numbered first and found by their number, so that
    one row never stands for another.
    """
    unclear = docs.groupBy(id_col).agg(F.count("*").alias("n")).where(F.col(id_col).isNull() | (F.col("n") > 1))
    if unclear.isEmpty():
        return without_rows(docs, find(docs).select(F.col("doc_id").alias(id_col)), id_col)
    spark, number = docs.sparkSession, f"row_{uuid.uuid4().hex}"
    folder = work_dir(spark, "numbered", number)
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    found = find(numbered.withColumn(id_col, F.col(number)))
    return without_rows(numbered, found.select(F.col("doc_id").alias(number)), number).drop(number)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two needed columns, under fixed names; a null text counts as empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the ids, by checksum, whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))
