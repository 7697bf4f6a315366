"""Selection jobs: reduce a train/test pair to k features and write the reduced tables.

``selection_job`` reads both tables with explicit schemas, quarantines invalid rows,
prepares the method's recipe, fits the selector on the union of both splits, and writes

    <work>/selection/<method>/<run_id>/train     CSV: f0..f{k-1} values, f{k} label index
    <work>/selection/<method>/<run_id>/test
    <work>/selection/<method>/<run_id>/ranking   rank, feature, score
    <work>/selection/<method>/<run_id>/quarantine

then a ``_COMPLETE`` marker.  Running again with the same run id after a stop rewrites the
incomplete set; a complete set is read back instead of recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featsieve.functions.arrays import flatten_exprs
from featsieve.operators.selection import SelectionInputs, check_method
from featsieve.session import new_run_id
from featsieve.sources import feature_tables as ft
from featsieve.sources import store

RANKING_SCHEMA = T.StructType([T.StructField("rank", T.IntegerType()),
                               T.StructField("feature", T.StringType()),
                               T.StructField("score", T.DoubleType())])


def feature_name(layout: ft.TableLayout, j: int) -> str:
    return layout.feature_cols[j]


def ranking_frame(spark: SparkSession, layout: ft.TableLayout,
                  ranking: list[tuple[int, int, float]]) -> DataFrame:
    rows = [(int(r), feature_name(layout, j), float(s)) for r, j, s in ranking]
    return spark.createDataFrame(rows, RANKING_SCHEMA)


@dataclass
class SelectionOutput:
    ranking: DataFrame
    folder: str
    run_id: str

    @property
    def train_path(self) -> str:
        return f"{self.folder}/train"

    @property
    def test_path(self) -> str:
        return f"{self.folder}/test"


def write_reduced(reduced: DataFrame, width: int, folder: str) -> None:
    """One CSV folder per split: ``f0..f{width-1}`` values and ``f{width}`` label index."""
    cols = flatten_exprs("selected", width) + [f"CAST(label_index AS DOUBLE) AS `f{width}`"]
    for split in ("train", "test"):
        store.write_csv(reduced.where(F.col("split") == split).selectExpr(*cols), f"{folder}/{split}")


def selection_job(spark: SparkSession, inputs: SelectionInputs, method: str, k: int = 20,
                  run_id: str | None = None) -> SelectionOutput:
    """Fit ``method`` on ``inputs``, write the reduced train and test tables, return the ranking."""
    check_method(method)
    run_id = run_id or new_run_id()
    folder = store.run_dir(spark, "selection", method, run_id)
    if store.is_complete(spark, folder):
        ranking = spark.read.schema(RANKING_SCHEMA).option("header", True).csv(f"{folder}/ranking")
        return SelectionOutput(ranking, folder, run_id)
    reduced, ranking = inputs.reduced(method, k)
    width = min(k, inputs.width)
    write_reduced(reduced, width, folder)
    store.write_parquet(inputs.tables.quarantine, f"{folder}/quarantine")
    frame = ranking_frame(spark, inputs.layout, ranking)
    store.write_csv(frame.coalesce(1), f"{folder}/ranking")
    store.mark_complete(spark, folder)
    return SelectionOutput(frame, folder, run_id)


def read_reduced(spark: SparkSession, output: SelectionOutput, k: int) -> tuple[DataFrame, DataFrame]:
    """The written train and test tables, read back with their explicit schema."""
    schema = ft.selected_table_schema(k)
    read = spark.read.schema(schema).option("header", True)
    return read.csv(output.train_path), read.csv(output.test_path)


def inputs_for(spark: SparkSession, data_dir: str) -> SelectionInputs:
    return SelectionInputs(ft.load_dir(spark, data_dir))


def _job(method: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return selection_job(spark, inputs_for(spark, data_dir), method, 20).ranking
    run.__name__ = f"select_{method}_job"
    run.__doc__ = f"Whole selection job with method {method!r}: 20 features, reduced tables written."
    return run


select_chisq_job = _job("chisq")
select_mim_job = _job("mim")
select_mifs_job = _job("mifs")
select_mrmr_job = _job("mrmr")
select_jmi_job = _job("jmi")
select_icap_job = _job("icap")
select_cmim_job = _job("cmim")
select_if_job = _job("if")
select_relieff_job = _job("relieff")
select_relieff_discrete_job = _job("relieff_discrete")


def select_labelled_table(spark: SparkSession, data_dir: str, k: int = 3, run_id: str | None = None) -> DataFrame:
    """mRMR selection of k columns of the picture measures, a labelled table with free column names."""
    train, test = (spark.read.parquet(f"{data_dir}/measures_{split}.parquet") for split in ("train", "test"))
    return selection_job(spark, SelectionInputs(ft.labelled_pair(train, test)), "mrmr", k, run_id).ranking


def reduce_pca_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid rows on the 20 leading principal axes (uncentred) and write the reduced tables."""
    inputs = inputs_for(spark, data_dir)
    selection_job(spark, inputs, "pca", 20)
    reduced, _ = inputs.reduced("pca", 20)
    return reduced.select("split", F.col(inputs.id_col).alias("sample_id"), F.col("selected").alias("components"))
