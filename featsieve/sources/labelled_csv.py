"""Labelled tables as comma-separated files with a header line: the last column is the label, all others are features.

Labels come back exactly as they were, whatever characters they hold, and empty ones stay apart
from missing ones. Quotes are doubled inside quoted values, as spreadsheets do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Rows of a file at most: values may hold line breaks, so a file is read by one task.
ROWS_PER_FILE = 1_000_000

FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a labelled table as a folder of files, each with the header line."""
    df.write.mode("overwrite").options(**FORMAT, maxRecordsPerFile=rows_per_file, emptyValue='""').csv(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or a folder of files: features as doubles, the label as text, both null where missing.

    Names come from the header. A feature that is no number stops the job with an error. The files
    of a folder must have the same columns in the same order.
    """
    names = spark.read.options(**FORMAT, multiLine=True).csv(path).columns
    if len(names) < 2:
        raise ValueError(f"{path} has no feature column beside the label")
    schema = T.StructType([*(T.StructField(n, T.DoubleType()) for n in names[:-1]), T.StructField(names[-1], T.StringType())])
    empty = uuid.uuid4().hex  # stands for a quoted empty value, which Spark would take for a missing one
    rows = spark.read.schema(schema).options(**FORMAT, multiLine=True, mode="FAILFAST", enforceSchema=False, emptyValue=empty).csv(path)
    return rows.replace(empty, "", [names[-1]])
