"""Appending labelled feature rows to a headerless CSV folder, once per sample.

The folder is plain CSV that any later job reads (``f000..f127`` values, then the integer
label; a null is an empty field).  Bookkeeping lives in ``_``-prefixed subfolders, which
Spark's file sources skip:

    _ledger/run_id=<run>/   ids written by each run (parquet)
    _staging/<run>/         the run's new rows and their CSV parts before publication
    _commits/<run>          marker of a finished run

A run (1) stages the rows whose ids are not in the ledger, (2) records its ids in the ledger,
(3) renames its CSV parts into the folder under names derived from the run id, and (4) writes
its commit marker.  Each step is idempotent, so a run restarted with the same id after a stop
resumes where it stopped and never publishes a sample twice.  Earlier content is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featsieve.functions.arrays import columns_array
from featsieve.sources import store
from featsieve.sources.feature_tables import IMAGE_FEATURES, TableLayout


def _schema(layout: TableLayout) -> T.StructType:
    fields = [T.StructField(c, T.DoubleType(), True) for c in layout.feature_cols]
    fields.append(T.StructField("label", T.IntegerType(), True))
    return T.StructType(fields)


def append_rows(spark: SparkSession, rows: DataFrame, target: str, run_id: str,
                layout: TableLayout = IMAGE_FEATURES) -> None:
    """Append the rows of ``rows`` (raw layout) whose ids the folder does not hold yet.

    Runs that stopped halfway are finished first, so their ids count as written only when their
    rows are there, whichever run id comes next.
    """
    for stopped in store.list_names(spark, f"{target}/_staging"):
        if stopped != run_id and store.is_complete(spark, f"{target}/_staging/{stopped}/rows"):
            _publish(spark, target, stopped, layout)
    if store.exists(spark, f"{target}/_commits/{run_id}"):
        return
    ledger, staged = f"{target}/_ledger", f"{target}/_staging/{run_id}/rows"
    id_col = layout.id_col
    if not store.is_complete(spark, staged):
        fresh = rows.dropDuplicates([id_col])
        written = [n for n in store.list_names(spark, ledger) if n.startswith("run_id=") and n != f"run_id={run_id}"]
        if written:
            prior = spark.read.parquet(*[f"{ledger}/{n}" for n in written]).select(id_col)
            fresh = fresh.join(prior, id_col, "left_anti")
        cols = [f"`{id_col}`", *[f"CAST(`{c}` AS DOUBLE) AS `{c}`" for c in layout.feature_cols],
                f"CAST(`{layout.label_col}` AS INT) AS label"]
        store.write_parquet(fresh.selectExpr(*cols), staged)
        store.mark_complete(spark, staged)
    _publish(spark, target, run_id, layout)


def _publish(spark: SparkSession, target: str, run_id: str, layout: TableLayout) -> None:
    """Bring a run whose rows are staged to its end, from wherever it stopped."""
    commit = f"{target}/_commits/{run_id}"
    if store.exists(spark, commit):
        return
    ledger, staging = f"{target}/_ledger/run_id={run_id}", f"{target}/_staging/{run_id}"
    staged = spark.read.parquet(f"{staging}/rows")
    if not store.is_complete(spark, ledger):
        store.write_parquet(staged.select(layout.id_col), ledger)
        store.mark_complete(spark, ledger)
    if not store.is_complete(spark, f"{staging}/csv"):
        (staged.select(*layout.feature_cols, "label").write.mode("overwrite")
               .option("header", False).csv(f"{staging}/csv"))
        store.mark_complete(spark, f"{staging}/csv")
    # a part keeps its name, so the parts that are left after a stop never take another one's
    for name in store.list_names(spark, f"{staging}/csv"):
        if name.startswith("part-"):
            store.rename(spark, f"{staging}/csv/{name}", f"{target}/part-{run_id}-{name.removeprefix('part-')}")
    store.write_marker(spark, commit)


def read_rows(spark: SparkSession, target: str, layout: TableLayout = IMAGE_FEATURES) -> DataFrame:
    """The folder read back: ``features array<double>`` (nulls where empty) and ``label``."""
    df = spark.read.schema(_schema(layout)).option("header", False).csv(target)
    return df.select(columns_array(layout.feature_cols, cast=None).alias("features"), "label")
