"""Image jobs over a picture store and its annotation lines.

Every function takes the store listing and annotation lines by path (a data folder holding
``image_files`` and ``val_annotation_lines`` for the ``(spark, data_dir)`` forms).
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featsieve.functions.arrays import pick
from featsieve.functions.class_tokens import class_id
from featsieve.operators import information, models, prepare
from featsieve.operators.featurize import Network, featurize
from featsieve.operators.prepare import LabelIndex
from featsieve.session import new_run_id, persist
from featsieve.sources import images as I
from featsieve.sources import store
from featsieve.sources.feature_tables import TableLayout, pack_features, read_table

CLASS_ID_SQL = """
SELECT class_token,
       CASE WHEN regexp_matches(substr(class_token, 2), '^[0-9]+$')
            THEN TRY_CAST(substr(class_token, 2) AS INTEGER) END AS class_id
FROM (
  SELECT DISTINCT regexp_extract(path, '^train/([^/]+)/', 1) AS class_token
  FROM image_files WHERE regexp_matches(path, '^train/[^/]+/')
  UNION
  SELECT DISTINCT trim(split_part(rtrim(line, E' \\t\\r\\n'), E'\\t', 2)) AS class_token
  FROM val_annotation_lines
  WHERE rtrim(line, E' \\t\\r\\n') <> '' AND len(string_split(rtrim(line, E' \\t\\r\\n'), E'\\t')) >= 2
)
WHERE class_token <> ''
"""


# annotation lines to one row per file name; files whose distinct lines disagree are dropped
ANNOTATIONS_SQL = r"""
WITH t AS (SELECT DISTINCT regexp_replace(line, '\s+$', '') AS line FROM val_annotation_lines),
p AS (SELECT string_split(line, chr(9)) AS parts FROM t WHERE line <> ''),
f AS (SELECT parts[1] AS file_name, parts[2] AS class_token, parts,
             len(parts) >= 6 AND parts[3] <> '' AND parts[4] <> '' AND parts[5] <> '' AND parts[6] <> '' AS complete
      FROM p WHERE len(parts) >= 2 AND parts[1] <> '' AND parts[2] <> ''),
g AS (SELECT file_name FROM f GROUP BY file_name HAVING count(*) = 1)
SELECT f.file_name, class_token,
       CASE WHEN regexp_matches(substr(class_token, 2), '^[0-9]+$')
            THEN TRY_CAST(substr(class_token, 2) AS INTEGER) END AS label,
       CASE WHEN complete THEN TRY_CAST(parts[3] AS INTEGER) END AS x1,
       CASE WHEN complete THEN TRY_CAST(parts[4] AS INTEGER) END AS y1,
       CASE WHEN complete THEN TRY_CAST(parts[5] AS INTEGER) END AS x2,
       CASE WHEN complete THEN TRY_CAST(parts[6] AS INTEGER) END AS y2
FROM f JOIN g USING (file_name)
"""


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.read_store(spark, f"{data_dir}/image_files.parquet")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/val_annotation_lines.parquet")


def read_class_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train pictures labelled by the class id of their folder: path, label, height, width, n_channels."""
    pics = I.train_pictures(_store(spark, data_dir))
    return pics.select("path", class_id(F.col("token")).alias("label"), "height", "width", "n_channels")


def image_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train pictures decoded to pixel arrays, labelled by the class token prefix of the file name."""
    pics = I.train_pictures(_store(spark, data_dir), with_pixels=True)
    prefix = F.substring_index(F.col("file_name"), "_", 1)
    return pics.select("path", class_id(prefix).alias("label"), "height", "width", "n_channels", "pixels")


def image_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable train pictures per class and each class's share of all of them.

    The per-class counts are class-sized; the share's denominator is a window over them.
    """
    counts = read_class_folders(spark, data_dir).groupBy("label").agg(F.count("*").alias("pictures"))
    total = F.sum("pictures").over(Window.partitionBy())
    return counts.select("label", "pictures", (F.col("pictures") / total).alias("share"))


def repeated_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pictures stored more than once, by size and pixel values, with all their paths.

    Such copies leak between folds and from train to validation. Pixels are reduced to a digest
    where they are decoded, so no batch of decoded pictures is ever held.
    """
    groups = (I.picture_digests(_store(spark, data_dir)).groupBy("height", "width", "n_channels", "digest")
              .agg(F.sort_array(F.collect_list("path")).alias("paths"), F.count("*").alias("copies"),
                   F.count_if(F.col("path").startswith("train/")).alias("train_copies"),
                   F.count_if(F.col("path").startswith("val/")).alias("val_copies")))
    return groups.where("copies > 1").select(F.col("paths")[0].alias("path"), "copies", "train_copies", "val_copies", "paths")


def corrupt_image_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of the store no image job can use, with the reason."""
    return I.unusable_files(_store(spark, data_dir))


def read_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation annotation lines parsed into file name, class token, class id and box."""
    return I.parse_annotation_lines(_lines(spark, data_dir))


def parse_class_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class token of train folders and annotation lines with its integer class id."""
    folders = (_store(spark, data_dir).where(F.col("path").rlike(r"^train/[^/]+/"))
               .select(F.regexp_extract("path", r"^train/([^/]+)/", 1).alias("class_token")))
    trimmed = F.regexp_replace(F.col("line"), r"[\s]+$", "")
    parts = F.split(trimmed, "\t")
    notes = (_lines(spark, data_dir).where(trimmed != "").where(F.size(parts) >= 2)
             .select(F.trim(F.element_at(parts, 2)).alias("class_token")))
    tokens = folders.unionByName(notes).where(F.col("class_token") != "").distinct()
    return tokens.select("class_token", class_id(F.col("class_token")).alias("class_id"))


def labelled_validation(store_df: DataFrame, lines: DataFrame, with_pixels: bool = False) -> DataFrame:
    """Validation pictures joined to their annotations on the file name (an equi-join on a real key,
    so row order and partitioning cannot change the pairing)."""
    pics = I.val_pictures(store_df, with_pixels)
    notes = I.parse_annotation_lines(lines).select("file_name", "label")
    cols = ["path", "file_name", "label", "height", "width", "n_channels"] + (["pixels"] if with_pixels else [])
    return pics.join(notes, "file_name", "inner").select(*cols)


def label_validation_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation pictures with the class id of their annotation line."""
    return labelled_validation(_store(spark, data_dir), _lines(spark, data_dir))


def labelled_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """``split, path, label, height, width, n_channels, pixels`` of train and validation pictures."""
    st = _store(spark, data_dir)
    train = (I.train_pictures(st, with_pixels=True)
             .select(F.lit("train").alias("split"), "path", class_id(F.col("token")).alias("label"),
                     "height", "width", "n_channels", "pixels"))
    val = (labelled_validation(st, _lines(spark, data_dir), with_pixels=True)
           .select(F.lit("test").alias("split"), "path", "label", "height", "width", "n_channels", "pixels"))
    return train.unionByName(val)


def featurize_pictures(spark: SparkSession, data_dir: str, network: Network) -> DataFrame:
    """``split, path, label, features`` through ``network``."""
    return featurize(labelled_pictures(spark, data_dir), network).select("split", "path", "label", "features")


def network_features(spark: SparkSession, data_dir: str, network: Network, run_id: str | None = None) -> DataFrame:
    """``path, split, label, features`` of all labelled pictures through ``network``.

    The features are written first, as one table per split with the columns ``path, f000, ..., label``
    that selection and classification jobs read; the result comes from there.
    """
    folder = store.run_dir(spark, "features", network.name, run_id or new_run_id())
    layout = TableLayout(id_col="path", num_features=network.output_dim, id_type=T.StringType())
    if not store.is_complete(spark, folder):
        split = F.when(F.col("split") == "train", "train").otherwise("val")
        columns = [F.col("features")[j].alias(c) for j, c in enumerate(layout.feature_cols)]
        (featurize_pictures(spark, data_dir, network).select(split.alias("split"), "path", *columns, "label")
         .write.mode("overwrite").partitionBy("split").parquet(folder))
        store.mark_complete(spark, folder)
    tables = [read_table(spark, f"{folder}/split={s}", layout).select("path", F.lit(s).alias("split"), "label", pack_features(layout).alias("features"))
              for s in ("train", "val") if store.exists(spark, f"{folder}/split={s}")]
    if not tables:
        return spark.createDataFrame([], "path string, split string, label int, features array<double>")
    return reduce(DataFrame.unionByName, tables)


def _image_study(spark: SparkSession, data_dir: str, network: Network, classifier: str,
                 num_features: int = 50, sample: int = 20, seed: int = 42, run_id: str | None = None) -> DataFrame:
    """Featurize, index labels on train, keep the top chi-square features (binned), fit, evaluate."""
    feats = persist(featurize_pictures(spark, data_dir, network))
    train = feats.where(F.col("split") == "train")
    index = LabelIndex.fit(train)
    table = index.apply(feats)
    cuts = prepare.exact_cuts(table.where(F.col("split") == "train").select("features"), 10,
                              width=network.output_dim)
    binned = prepare.discretize(table, cuts)
    ranked = information.chi_square_ranking(information.chi_square(binned.where(F.col("split") == "train"), width=network.output_dim))
    keep = sorted(j for (j, _s, _d, _p, r) in ranked if r <= num_features)
    selected = table.withColumn("features", pick("features", keep))
    vec = persist(models.ArrayToVector().transform(selected))
    tr = vec.where(F.col("split") == "train")
    if classifier == "logistic":
        model = LogisticRegression(maxIter=20, regParam=0.05, elasticNetParam=0.3, labelCol="label_index",
                                   featuresCol="vec").fit(tr)
    else:
        model = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=seed, labelCol="label_index",
                                       featuresCol="vec").fit(tr)
    key = F.xxhash64(F.lit(seed), F.col("path"))
    sampled = tr.orderBy(key, "path").limit(sample)
    test = vec.where(F.col("split") == "test")
    back = IndexToString(inputCol="prediction", outputCol="predicted_text", labels=[str(x) for x in index.labels])

    def acc(df: DataFrame) -> float:
        scored = back.transform(model.transform(df))
        row = scored.agg(F.avg((F.col("predicted_text").cast("int") == F.col("label")).cast("double"))).first()
        return float(row[0]) if row[0] is not None else 0.0
    rows = [("train_sample_accuracy", acc(sampled)), ("test_accuracy", acc(test)),
            ("selected_features", float(len(keep)))]
    folder = store.run_dir(spark, "images", f"{classifier}_{network.name}", run_id or new_run_id())
    model.write().overwrite().save(f"{folder}/model")
    store.mark_complete(spark, folder)
    vec.unpersist()
    feats.unpersist()
    return spark.createDataFrame(rows, "metric string, value double")


def image_logistic_job(spark: SparkSession, data_dir: str, network: Network, **kw) -> DataFrame:
    """Research job: featurize, chi-square selection, multinomial logistic regression; sampled train
    accuracy and test accuracy in original class ids."""
    return _image_study(spark, data_dir, network, "logistic", **kw)


def image_tree_job(spark: SparkSession, data_dir: str, network: Network, **kw) -> DataFrame:
    """Research job: featurize with a second network, chi-square selection, decision tree on the
    indexed labels; sampled train accuracy and test accuracy in original class ids."""
    return _image_study(spark, data_dir, network, "tree", **kw)
