"""Evaluation of logged classifier runs (``scored_rows``).

Each function takes a Spark session and a data folder holding ``scored_rows`` and returns
one report.  Rows repeated with the same run and sample are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featsieve.operators import metrics as M
from featsieve.session import new_run_id
from featsieve.sources import store

ACCURACY_SQL = """
SELECT run_id, split, COUNT(*) AS rows,
       AVG(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM (SELECT DISTINCT ON (run_id, sample_id) * FROM scored_rows)
GROUP BY run_id, split
"""

CONFUSION_SQL = """
SELECT run_id, split, label, prediction, COUNT(*) AS rows
FROM (SELECT DISTINCT ON (run_id, sample_id) * FROM scored_rows)
GROUP BY run_id, split, label, prediction
"""

WEIGHTED_F1_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, sample_id) * FROM scored_rows),
lab AS (SELECT run_id, split, label AS cls, COUNT(*) AS support,
               SUM(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS tp
        FROM s GROUP BY ALL),
pre AS (SELECT run_id, split, prediction AS cls, COUNT(*) AS predicted FROM s GROUP BY ALL)
SELECT lab.run_id, lab.split,
       SUM(support * 2.0 * tp / (support + COALESCE(predicted, 0))) / SUM(support) AS f1
FROM lab LEFT JOIN pre USING (run_id, split, cls)
GROUP BY lab.run_id, lab.split
"""

TOP_N_ACCURACY_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, sample_id) * FROM scored_rows WHERE probability IS NOT NULL),
o AS (SELECT run_id, split,
             len(list_filter(range(len(probability)),
                 lambda i: probability[i + 1] > probability[CAST(label AS INT) + 1]
                      OR (probability[i + 1] = probability[CAST(label AS INT) + 1] AND i > CAST(label AS INT)))) AS outrank
      FROM s)
SELECT run_id, split, AVG(CASE WHEN outrank < 5 THEN 1.0 ELSE 0.0 END) AS top_n_accuracy
FROM o GROUP BY run_id, split
"""

CLASS_COUNT_SQL = """
SELECT run_id, CAST(MAX(label) + 1 AS INTEGER) AS num_classes FROM scored_rows GROUP BY run_id
"""


PER_CLASS_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, sample_id) * FROM scored_rows),
c AS (SELECT run_id, split, label AS class_index, 1 AS support, 0 AS predicted, (label = prediction)::INT AS tp FROM s
      UNION ALL SELECT run_id, split, prediction, 0, 1, 0 FROM s)
SELECT run_id, split, class_index, SUM(support)::BIGINT AS support, SUM(predicted)::BIGINT AS predicted,
       SUM(tp) / NULLIF(SUM(predicted), 0) AS precision, SUM(tp) / NULLIF(SUM(support), 0) AS recall,
       2.0 * SUM(tp) / (SUM(support) + SUM(predicted)) AS f1
FROM c GROUP BY ALL
"""

CALIBRATION_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, sample_id) *, list_max(probability) AS p FROM scored_rows WHERE probability IS NOT NULL)
SELECT run_id, split, LEAST(FLOOR(p * 10), 9)::INT AS bin, COUNT(*) AS rows, AVG(p) AS mean_probability,
       AVG((prediction = label)::INT) AS hit_rate
FROM s GROUP BY ALL
"""

COMPARE_RUNS_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, sample_id) run_id, split, sample_id, prediction = label AS hit FROM scored_rows),
p AS (SELECT a.split, a.run_id AS run_a, b.run_id AS run_b, COUNT(*) FILTER (a.hit AND b.hit) AS both_right,
             COUNT(*) FILTER (a.hit AND NOT b.hit) AS only_a_right, COUNT(*) FILTER (b.hit AND NOT a.hit) AS only_b_right,
             COUNT(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
      FROM s a JOIN s b ON a.split = b.split AND a.sample_id = b.sample_id AND a.run_id < b.run_id GROUP BY ALL)
SELECT *, CASE WHEN only_a_right + only_b_right = 0 THEN 0
          ELSE (only_a_right - only_b_right) ** 2 / (only_a_right + only_b_right) END AS statistic FROM p
"""

MODEL_DRIFT_SQL = """
WITH s AS (SELECT DISTINCT ON (prediction_id) * FROM served_predictions),
w AS (SELECT *, ((epoch_us(predicted_at) - MIN(epoch_us(predicted_at)) OVER (PARTITION BY model_version)) // 604800000000)::INT AS week FROM s),
p AS (SELECT model_version, week, prediction, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY model_version, week) AS share FROM w GROUP BY model_version, week, prediction),
c AS (SELECT * FROM (SELECT DISTINCT model_version, week FROM p) JOIN (SELECT DISTINCT model_version, prediction FROM p) USING (model_version)),
d AS (SELECT c.model_version, c.week, SUM(ABS(COALESCE(a.share, 0) - COALESCE(b.share, 0))) / 2 AS drift
      FROM c LEFT JOIN p a USING (model_version, week, prediction)
      LEFT JOIN p b ON b.model_version = c.model_version AND b.week = 0 AND b.prediction = c.prediction GROUP BY ALL)
SELECT model_version, week, COUNT(*) AS predictions, COUNT(label) AS labelled,
       AVG((prediction = label)::INT) AS accuracy, AVG(confidence) AS mean_confidence, ANY_VALUE(drift) AS drift
FROM w JOIN d USING (model_version, week) GROUP BY model_version, week
"""


def read_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/scored_rows.parquet")


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dedupe_scored(read_scored(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct scored rows whose prediction equals the label, per run and split."""
    return (scored(spark, data_dir).groupBy("run_id", "split")
            .agg(F.count("*").alias("rows"),
                 F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each true class was predicted as each class, per run and split."""
    return M.confusion(scored(spark, data_dir), ["run_id", "split"]).select(
        "run_id", "split", "label", "prediction", "rows")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 per run and split."""
    conf = M.confusion(scored(spark, data_dir), ["run_id", "split"])
    return M.metrics_from_confusion(conf, ["run_id", "split"]).select("run_id", "split", "f1")


def _with_prob(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(spark, data_dir).where(F.col("probability").isNotNull())


def top_n_labels(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most probable classes of every logged prediction with probabilities."""
    return _with_prob(spark, data_dir).select("run_id", "sample_id",
                                              M.top_labels(F.col("probability"), n).alias("top_labels"))


def top_n_accuracy(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Share of rows whose label is among the n most probable classes, per run and split."""
    hit = (M.outranking(F.col("probability"), F.col("label")) < n).cast("double")
    return _with_prob(spark, data_dir).groupBy("run_id", "split").agg(F.avg(hit).alias("top_n_accuracy"))


def top_n_accuracy_curve(spark: SparkSession, data_dir: str, max_n: int = 10) -> DataFrame:
    """Top-N accuracy for N = 1..max_n from one pass: each row's outrank count is computed once."""
    rows = _with_prob(spark, data_dir).select(
        "run_id", "split", M.outranking(F.col("probability"), F.col("label")).alias("o"))
    wide = rows.groupBy("run_id", "split").agg(
        *[F.avg((F.col("o") < n).cast("double")).alias(f"n{n}") for n in range(1, max_n + 1)])
    return (wide.unpivot(["run_id", "split"], [f"n{n}" for n in range(1, max_n + 1)], "n", "top_n_accuracy")
                .select("run_id", "split", F.substring("n", 2, 3).cast("int").alias("n"), "top_n_accuracy"))


def class_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes a run's model was built for: largest label index plus one (not a distinct count)."""
    return (read_scored(spark, data_dir).groupBy("run_id")
            .agg((F.max("label") + 1).cast("int").alias("num_classes")))


def report(scored_rows: DataFrame, top_n: int = 5) -> DataFrame:
    """``run_id, split, metric, value``: accuracy and f1 for every run, topNAccuracy for
    the methods that give probabilities (nb, tree, rf, mlp)."""
    keys = ["run_id", "split"]
    with_top = F.col("method").isin(*M.TOP_N_METHODS) & F.col("probability").isNotNull()
    hit = F.when(with_top, (M.outranking(F.col("probability"), F.col("label")) < top_n).cast("long"))
    conf = (scored_rows.groupBy("run_id", "split", "label", "prediction")
                       .agg(F.count("*").alias("rows"), F.sum(hit).alias("top_hits"),
                            F.max(with_top.cast("int")).alias("has_top")))
    wide = M.metrics_from_confusion(conf, keys, with_top_n=True)
    has_top = conf.groupBy(*keys).agg(F.max("has_top").alias("has_top"))
    wide = (wide.join(has_top, keys)
                .withColumn("topNAccuracy", F.when(F.col("has_top") == 1, F.col("topNAccuracy"))))
    return M.long_form(wide, keys, ["accuracy", "f1", "topNAccuracy"])


def evaluation_report(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Metrics report of every logged run per split; also written as one metric,value table per
    run and split (``.../run_id=<run>/split=<split>/``) in a single partitioned write."""
    rep = report(scored(spark, data_dir))
    folder = store.run_dir(spark, "evaluation", "report", run_id or new_run_id())
    if not store.is_complete(spark, folder):
        (rep.repartition("run_id", "split").write.mode("overwrite").partitionBy("run_id", "split")
            .option("header", True).csv(f"{folder}/tables"))
        store.mark_complete(spark, folder)
    return rep


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of every class that occurs in a run and split, from the confusion counts."""
    cells = confusion_matrix(spark, data_dir)
    hit = F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)
    sides = F.explode(F.array(F.struct(F.col("label").alias("class_index"), F.col("rows").alias("support"), F.lit(0).cast("long").alias("predicted"), hit.alias("tp")),
                              F.struct(F.col("prediction").alias("class_index"), F.lit(0).cast("long").alias("support"), F.col("rows").alias("predicted"), F.lit(0).cast("long").alias("tp"))))
    sums = (cells.select("run_id", "split", sides.alias("c")).groupBy("run_id", "split", "c.class_index")
            .agg(*(F.sum(f"c.{k}").alias(k) for k in ("support", "predicted", "tp"))))
    return sums.select("run_id", "split", "class_index", "support", "predicted", F.try_divide("tp", "predicted").alias("precision"),
                       F.try_divide("tp", "support").alias("recall"), (2 * F.col("tp") / (F.col("support") + F.col("predicted"))).alias("f1"))


def calibration_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against hit rate, in ten equal bins per run and split."""
    rows = read_scored(spark, data_dir).where("probability IS NOT NULL").select(
        "run_id", "split", "sample_id", F.array_max("probability").alias("p"), (F.col("prediction") == F.col("label")).cast("double").alias("hit"))
    width = F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int")
    return (rows.dropDuplicates(["run_id", "sample_id"]).groupBy("run_id", "split", width.alias("bin"))
            .agg(F.count("*").alias("rows"), F.avg("p").alias("mean_probability"), F.avg("hit").alias("hit_rate")))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """McNemar's comparison of every two runs on the samples that both scored.

    The runs of a sample meet in one small group, as many as there are runs; their pairs are then
    counted map-side.
    """
    rows = read_scored(spark, data_dir).select("run_id", "split", "sample_id", (F.col("prediction") == F.col("label")).alias("hit"))
    runs = rows.groupBy("split", "sample_id", "run_id").agg(F.first("hit").alias("hit"))
    met = runs.groupBy("split", "sample_id").agg(F.sort_array(F.collect_list(F.struct("run_id", "hit"))).alias("runs"))
    first = met.select("split", "runs", F.posexplode("runs").alias("i", "a"))
    pairs = first.select("split", "a", F.explode(F.slice("runs", F.col("i") + 2, F.size("runs"))).alias("b"))

    def count(a: bool, b: bool):
        return F.count_if((F.col("a.hit") == a) & (F.col("b.hit") == b))

    counts = pairs.groupBy("split", F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        count(True, True).alias("both_right"), count(True, False).alias("only_a_right"),
        count(False, True).alias("only_b_right"), count(False, False).alias("both_wrong"))
    a, b = F.col("only_a_right"), F.col("only_b_right")
    return counts.withColumn("statistic", F.coalesce(F.try_divide((a - b) * (a - b), a + b), F.lit(0.0)))


def model_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, confidence and change of the predicted classes of every served model, by week.

    Weeks count from a model's first prediction. Drift is half the summed difference between a
    week's class shares and those of the first week, which equals the sum of all gains. Rows are
    counted per model, week and class first; the windows then hold one row per class or week.
    """
    served = spark.read.parquet(f"{data_dir}/served_predictions.parquet").dropDuplicates(["prediction_id"])
    served = served.withColumn("at", F.unix_micros("predicted_at"))
    starts = served.groupBy("model_version").agg(F.min("at").alias("start"))
    week = F.floor((F.col("at") - F.col("start")) / F.lit(7 * 86_400_000_000)).cast("int")
    cells = (served.join(starts, "model_version").groupBy("model_version", week.alias("week"), "prediction")
             .agg(F.count("*").alias("n"), F.count("label").alias("labelled"), F.count_if(F.col("prediction") == F.col("label")).alias("hits"),
                  F.sum("confidence").alias("confidence")))
    shares = cells.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("model_version", "week")))
    at_first = F.max(F.when(F.col("week") == 0, F.col("share"))).over(Window.partitionBy("model_version", "prediction"))
    gains = shares.withColumn("gain", F.greatest(F.col("share") - F.coalesce(at_first, F.lit(0.0)), F.lit(0.0)))
    return gains.groupBy("model_version", "week").agg(
        F.sum("n").alias("predictions"), F.sum("labelled").alias("labelled"), F.try_divide(F.sum("hits"), F.sum("labelled")).alias("accuracy"),
        (F.sum("confidence") / F.sum("n")).alias("mean_confidence"), F.least(F.sum("gain"), F.lit(1.0)).alias("drift"))
