"""Structured Streaming jobs: ingestion, scoring, evaluation and picture decoding as files arrive.

Each job reads a table folder as a file stream (one table selected with ``pathGlobFilter``),
keeps its progress and state in a checkpoint under the shared work folder, and writes through
``foreachBatch`` into ``batch_id=<n>`` partitions that a replayed batch overwrites, or through
the exactly-once file sink.  A job restarted with the same run id resumes from its checkpoint:
no row is lost and none is written twice.

``run_until_caught_up`` drives a query with ``trigger(availableNow=True)``, which processes
everything present and stops; a long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featsieve.functions.class_tokens import class_id
from featsieve.operators import metrics as M
from featsieve.plans import modeling
from featsieve.session import new_run_id, work_dir
from featsieve.sources import feature_tables as ft
from featsieve.sources import images as I
from featsieve.sources import store


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one table in ``folder``: every ``<table>*.parquet``, a file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{table}*.parquet")


def run_until_caught_up(spark: SparkSession, writer, checkpoint: str) -> None:
    """Process everything present and stop.

    Streams here remember the ids of all rows for good, so their state is kept in RocksDB on the
    executors' disks, not in memory, unless the session names another provider.
    """
    given = spark.conf.get(STATE_STORE, None)
    if given is None or given.endswith(".HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.unset(STATE_STORE) if given is None else spark.conf.set(STATE_STORE, given)
    query.awaitTermination()


def _batch_writer(targets: dict[str, tuple]):
    """foreachBatch body writing each named subset to ``<path>/batch_id=<id>`` (overwrite: idempotent)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for _name, (path, select) in targets.items():
                select(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not _has_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _has_files(spark: SparkSession, path: str) -> bool:
    return bool([n for n in store.list_names(spark, path) if n.startswith("batch_id=")])


# --------------------------------------------------------------------------- feature rows

CLEAN_SCHEMA = T.StructType([T.StructField("sample_id", T.LongType()), T.StructField("label", T.IntegerType()),
                             T.StructField("features", T.ArrayType(T.DoubleType()))])
QUARANTINE_SCHEMA = T.StructType([T.StructField("sample_id", T.LongType()), T.StructField("label", T.IntegerType()),
                                  T.StructField("reason", T.StringType())])


def ingest_feature_rows(spark: SparkSession, data_dir: str, run_id: str | None = None,
                        table: str = "feature_train") -> tuple[DataFrame, DataFrame]:
    """Stream arriving feature rows into a clean table and a quarantine; returns both read back.

    Repeats of an already seen sample are dropped by streaming deduplication on the id, whose
    state lives in the checkpoint and so survives restarts.  Copies are identical rows, so
    deduplicating before validation keeps exactly the first valid row of every sample.
    """
    layout = ft.IMAGE_FEATURES
    root = work_dir(spark, "streams", "feature_rows", run_id or new_run_id())
    rows = (table_stream(spark, data_dir, table, layout.schema())
            .select(layout.id_col, "label", ft.pack_features(layout).alias("features"))
            .dropDuplicates([layout.id_col]))
    reason = (F.when(F.col("label").isNull(), F.lit("null_label"))
               .when(F.exists("features", lambda x: x.isNull()), F.lit("null_feature")))
    tagged = rows.withColumn("reason", reason)
    targets = {
        "clean": (f"{root}/clean", lambda b: b.where(F.col("reason").isNull()).select("sample_id", "label", "features")),
        "quarantine": (f"{root}/quarantine", lambda b: b.where(F.col("reason").isNotNull())
                       .select("sample_id", "label", "reason")),
    }
    run_until_caught_up(spark, tagged.writeStream.foreachBatch(_batch_writer(targets)), f"{root}/checkpoint")
    return (_read_batches(spark, f"{root}/clean", CLEAN_SCHEMA),
            _read_batches(spark, f"{root}/quarantine", QUARANTINE_SCHEMA))


def stream_ingest_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean table of the streamed training rows: one row per distinct valid sample."""
    clean, _ = ingest_feature_rows(spark, data_dir)
    return clean.select("sample_id", "label", "features")


# --------------------------------------------------------------------------- scoring

def score_stream(spark: SparkSession, data_dir: str, model_path: str, run_id: str | None = None,
                 table: str = "feature_test") -> DataFrame:
    """Score arriving rows with a stored pipeline (loaded once) into an exactly-once parquet sink."""
    layout = ft.IMAGE_FEATURES
    root = work_dir(spark, "streams", "nb_scores", run_id or new_run_id())
    model = PipelineModel.load(model_path)
    rows = (table_stream(spark, data_dir, table, layout.schema())
            .select(layout.id_col, "label", ft.pack_features(layout).alias("features"))
            .dropDuplicates([layout.id_col])
            .where(~F.exists("features", lambda x: x.isNull())))
    scored = modeling.apply_saved(model, rows)
    writer = scored.writeStream.format("parquet").option("path", f"{root}/scores").outputMode("append")
    run_until_caught_up(spark, writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/scores")


def stream_score_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored as they arrive with the stored naive Bayes pipeline."""
    model_path = modeling.saved_nb_model(spark, data_dir, new_run_id())
    return score_stream(spark, data_dir, model_path)


# --------------------------------------------------------------------------- evaluation

SCORED_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("split", T.StringType()), T.StructField("sample_id", T.LongType()),
    T.StructField("label", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())), T.StructField("scored_at", T.TimestampType()),
])


def evaluation_stream(spark: SparkSession, data_dir: str, run_id: str | None = None, top_n: int = 5) -> DataFrame:
    """Keep the confusion counts of every run up to date as logged predictions arrive.

    Late rows carry no special meaning here: they update their group's counts whenever they
    arrive, so no watermark drops them.  Copies are removed by streaming deduplication on
    (run, sample).  The state is the dedupe keys plus one counter per (run, split, label,
    prediction); each batch rewrites a snapshot of the counters, from which the report follows.
    """
    root = work_dir(spark, "streams", "evaluation", run_id or new_run_id())
    rows = table_stream(spark, data_dir, "scored_rows", SCORED_SCHEMA).dropDuplicates(["run_id", "sample_id"])
    with_top = F.col("method").isin(*M.TOP_N_METHODS) & F.col("probability").isNotNull()
    hit = F.when(with_top, (M.outranking(F.col("probability"), F.col("label")) < top_n).cast("long"))
    counts = (rows.groupBy("run_id", "split", "label", "prediction")
                  .agg(F.count("*").alias("rows"), F.sum(hit).alias("top_hits"),
                       F.max(with_top.cast("int")).alias("has_top")))

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/counts")

    run_until_caught_up(spark, counts.writeStream.outputMode("complete").foreachBatch(snapshot), f"{root}/checkpoint")
    conf = spark.read.parquet(f"{root}/counts")
    keys = ["run_id", "split"]
    wide = M.metrics_from_confusion(conf, keys, with_top_n=True)
    has_top = conf.groupBy(*keys).agg(F.max("has_top").alias("has_top"))
    wide = wide.join(has_top, keys).withColumn("topNAccuracy", F.when(F.col("has_top") == 1, F.col("topNAccuracy")))
    return M.long_form(wide, keys, ["accuracy", "f1", "topNAccuracy"])


def stream_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation report of every run, maintained from the stream of logged predictions."""
    return evaluation_stream(spark, data_dir)


# --------------------------------------------------------------------------- pictures

PIXEL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("label", T.IntegerType()),
    T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()), T.StructField("pixels", T.ArrayType(T.IntegerType())),
])
REJECT_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("length", T.LongType())])
STORE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])


def ingest_pictures(spark: SparkSession, data_dir: str, run_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode train pictures as their files land; append pixels, record undecodable files.

    File arrival order does not matter (no watermark); each file is decoded in the batch that
    first sees it, and the checkpoint keeps a restart from decoding it again.
    """
    root = work_dir(spark, "streams", "pictures", run_id or new_run_id())
    files = table_stream(spark, data_dir, "image_files", STORE_SCHEMA).where(F.col("path").rlike(I.TRAIN_PATTERN))
    decoded = files.select("path", "length", I.last_part(F.col("path")).alias("file_name"),
                           I.decode_pixels(F.col("content")).alias("d"))
    prefix = F.substring_index(F.col("file_name"), "_", 1)
    targets = {
        "pixels": (f"{root}/pixels", lambda b: b.where(F.col("d.ok")).select(
            "path", class_id(prefix).alias("label"), "d.height", "d.width", "d.n_channels", "d.pixels")),
        "rejected": (f"{root}/rejected", lambda b: b.where(~F.col("d.ok")).select("path", "length")),
    }
    run_until_caught_up(spark, decoded.writeStream.foreachBatch(_batch_writer(targets)), f"{root}/checkpoint")
    return (_read_batches(spark, f"{root}/pixels", PIXEL_SCHEMA),
            _read_batches(spark, f"{root}/rejected", REJECT_SCHEMA))


def stream_image_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled pixel table built from the stream of picture files."""
    pixels, _ = ingest_pictures(spark, data_dir)
    return pixels
