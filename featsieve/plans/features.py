"""Reports and prepared tables over the labelled feature tables of a data folder.

Covers the entry step of every feature job (load, validate, quarantine), the preparation
recipes as tables, the per-feature scores behind the selectors, and table profiles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featsieve.functions.arrays import columns_array, names_array
from featsieve.operators import information, prepare
from featsieve.operators.selection import SelectionInputs
from featsieve.plans.selection import feature_name, inputs_for
from featsieve.session import new_run_id
from featsieve.sources import feature_tables as ft
from featsieve.sources import store


_ALL_FEATURES_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in ft.IMAGE_FEATURES.feature_cols)

# class index of every valid train label: falling count, ties by the label's text
INDEX_LABELS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (sample_id) * FROM feature_train),
v AS (SELECT label FROM t WHERE label IS NOT NULL AND {_ALL_FEATURES_PRESENT})
SELECT label,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS label_index,
       count(*) AS train_rows
FROM v GROUP BY label
"""

UNSEEN_TEST_LABELS_SQL = """
WITH tr AS (SELECT DISTINCT label FROM feature_train WHERE label IS NOT NULL),
te AS (SELECT DISTINCT ON (sample_id) sample_id, label FROM feature_test)
SELECT label, count(*) AS test_rows FROM te
WHERE label IS NOT NULL AND label NOT IN (SELECT label FROM tr)
GROUP BY label
"""


def load_feature_tables(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Valid rows of both splits: ``split, sample_id, label, features``.

    Invalid rows are written with their reason below the run's folder, as ``quarantine``.
    """
    tables = ft.load_dir(spark, data_dir)
    store.write_parquet(tables.quarantine, f"{store.run_dir(spark, 'features', 'load', run_id or new_run_id())}/quarantine")
    return tables.valid


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a feature job cannot use, with the reason."""
    return ft.load_dir(spark, data_dir).quarantine


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid train and test rows stacked into one table tagged by split (selectors fit on both)."""
    return ft.load_dir(spark, data_dir).valid.select("split", "sample_id", "label", "features")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 128 feature columns of each valid row packed in index order next to the label."""
    return union_splits(spark, data_dir)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class labels to indices by falling train frequency (ties by label text)."""
    tables = ft.load_dir(spark, data_dir)
    return prepare.LabelIndex.fit(tables.split("train")).table(spark)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores fitted on valid train rows, applied to both splits."""
    tables = ft.load_dir(spark, data_dir)
    valid = tables.valid
    means, stds = prepare.feature_moments(tables.split("train"))
    return prepare.standardize(valid, means, stds).select("split", "sample_id", "features")


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature rescaled to [0, 25] by each split's own range."""
    tables = ft.load_dir(spark, data_dir)
    return prepare.minmax_per_split(tables.valid).select("split", "sample_id", "features")


def prepare_discretized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact equal-frequency bins (10) fitted on train, with the class index."""
    inputs = inputs_for(spark, data_dir)
    return inputs.binned.select("split", "sample_id", "label_index", "bins")


def quantile_discretize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate equal-frequency bins (relative rank error 0.001) for very large tables."""
    inputs = SelectionInputs(ft.load_dir(spark, data_dir), exact_bins=False)
    return inputs.binned.select("split", "sample_id", "bins")


def mutual_information_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information (bits) between every binned feature and the class, ranked."""
    inputs = inputs_for(spark, data_dir)
    mi = inputs.relevance.mi
    order = sorted(range(len(mi)), key=lambda j: (-round(float(mi[j]), 9), j))
    rank = {j: r + 1 for r, j in enumerate(order)}
    rows = [(feature_name(inputs.layout, j), float(mi[j]), rank[j]) for j in range(len(mi))]
    return spark.createDataFrame(rows, "feature string, mi_bits double, rank int")


def _chisq_frame(spark: SparkSession, layout: ft.TableLayout, scores) -> DataFrame:
    ranked = information.chi_square_ranking(scores)
    rows = [(feature_name(layout, j), float(stat), int(dof), float(p), int(rank))
            for (j, stat, dof, p, rank) in ranked]
    return spark.createDataFrame(rows, "feature string, statistic double, dof int, p_value double, rank int")


def chisq_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of every binned feature against the class: statistic, dof, p-value, rank."""
    inputs = inputs_for(spark, data_dir)
    return _chisq_frame(spark, inputs.layout, information.chi_square(inputs.binned, width=inputs.width))


def chisq_bow_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of every visual-word count against the class; each distinct count a category.

    Counts are small non-negative integers, so the count itself is the category id.
    """
    layout = ft.VISUAL_WORDS
    both = (ft.read_table(spark, f"{data_dir}/bow_train.parquet", layout)
            .unionByName(ft.read_table(spark, f"{data_dir}/bow_val.parquet", layout))
            .where(F.col("label").isNotNull()))
    table = both.select(F.col("label").cast("double").alias("label_index"),
                        columns_array(layout.feature_cols, cast="INT").alias("bins"))
    return _chisq_frame(spark, layout, information.chi_square(table, width=layout.num_features))


def pairwise_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information and class-conditional mutual information of every feature pair."""
    inputs = inputs_for(spark, data_dir)
    pairs = information.pairwise_redundancy(inputs.binned, inputs.relevance)
    names = names_array([feature_name(inputs.layout, j) for j in range(inputs.width)])
    return pairs.select(F.element_at(names, F.col("a") + 1).alias("feature_a"),
                        F.element_at(names, F.col("b") + 1).alias("feature_b"),
                        "mi_bits", "cond_mi_bits")


def relieff_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous ReliefF weight of every feature with its rank."""
    inputs = inputs_for(spark, data_dir)
    w = inputs.relieff_weights(discrete=False)
    order = sorted(range(len(w)), key=lambda j: (-round(w[j], 9), j))
    rank = {j: r + 1 for r, j in enumerate(order)}
    rows = [(feature_name(inputs.layout, j), float(w[j]), rank[j]) for j in range(len(w))]
    return spark.createDataFrame(rows, "feature string, weight double, rank int")


def relieff_discrete_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete ReliefF weight of every binned feature with its rank."""
    inputs = inputs_for(spark, data_dir)
    w = inputs.relieff_weights(discrete=True)
    order = sorted(range(len(w)), key=lambda j: (-round(w[j], 9), j))
    rows = [(feature_name(inputs.layout, j), float(w[j]), rank) for rank, j in enumerate(order, 1)]
    return spark.createDataFrame(rows, "feature string, weight double, rank int")


# --------------------------------------------------------------------------- profiles

TABLES = ("feature_train", "feature_test")


def _profile_sql(table: str, cols: list[str]) -> str:
    listed = ", ".join(cols)
    return f"""
SELECT '{table}' AS table_name, printf('f%03d', i - 1) AS feature, count(*) AS rows,
       count(*) - count(v) AS nulls, count(DISTINCT v) AS distinct_values,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (SELECT generate_subscripts(l, 1) AS i, unnest(l) AS v FROM (SELECT [{listed}] AS l FROM {table}))
GROUP BY i"""


def _count_sql(table: str, cols: list[str]) -> str:
    present = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in cols)
    nonzero = " + ".join(f"CAST({c} IS NOT NULL AND {c} <> 0 AS INTEGER)" for c in cols)
    return f"""
SELECT '{table}' AS table_name, {len(cols)} AS num_features, CAST(min(p) AS INTEGER) AS min_present,
       CAST(max(p) AS INTEGER) AS max_present, sum(nz) / sum(p) AS nonzero_share
FROM (SELECT {present} AS p, {nonzero} AS nz FROM {table})"""


# per-feature profile of the stored rows of both raw tables
FEATURE_TABLE_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(t, ft.IMAGE_FEATURES.feature_cols) for t in TABLES)

# width and carried values of every labelled table
FEATURE_COUNT_SQL = " UNION ALL ".join(
    [_count_sql(t, ft.IMAGE_FEATURES.feature_cols) for t in TABLES]
    + [_count_sql(t, ft.VISUAL_WORDS.feature_cols) for t in ("bow_train", "bow_val")])


def _raw(spark: SparkSession, data_dir: str, name: str, layout: ft.TableLayout = ft.IMAGE_FEATURES) -> DataFrame:
    return ft.read_table(spark, f"{data_dir}/{name}.parquet", layout)


def feature_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width of each labelled table and how many feature values rows carry (ragged/sparse rows)."""
    out = None
    for name in ("feature_train", "feature_test", "bow_train", "bow_val"):
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        cols = ft.feature_columns(df)
        arr = columns_array(cols)
        present = F.size(F.filter(arr, lambda x: x.isNotNull()))
        nonzero = F.size(F.filter(arr, lambda x: x.isNotNull() & (x != 0)))
        one = (df.select(present.alias("p"), nonzero.alias("nz"))
                 .agg(F.min("p").cast("int").alias("min_present"), F.max("p").cast("int").alias("max_present"),
                      (F.sum("nz") / F.sum("p")).alias("nonzero_share"))
                 .select(F.lit(name).alias("table_name"), F.lit(len(cols)).alias("num_features"),
                         "min_present", "max_present", "nonzero_share"))
        out = one if out is None else out.unionByName(one)
    return out


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature rows, nulls, distinct values, min, max and mean over the stored rows.

    The table is unpivoted to ``(table, feature, value)`` cells; the exact distinct count
    groups on ``(feature, value)`` first, so no single task holds a feature's values.
    """
    out = None
    for name in TABLES:
        df = _raw(spark, data_dir, name)
        cells = df.select(F.posexplode(ft.pack_features(ft.IMAGE_FEATURES)).alias("j", "v"))
        stats = cells.groupBy("j").agg(F.count("*").alias("rows"),
                                       F.sum(F.col("v").isNull().cast("long")).alias("nulls"),
                                       F.min("v").alias("min_value"), F.max("v").alias("max_value"),
                                       F.avg("v").alias("mean_value"))
        distinct = (cells.where(F.col("v").isNotNull()).groupBy("j", "v").agg(F.lit(1).alias("one"))
                         .groupBy("j").agg(F.count("*").alias("distinct_values")))
        one = (stats.join(distinct, "j", "left").fillna(0, ["distinct_values"])
                    .select(F.lit(name).alias("table_name"),
                            F.format_string("f%03d", F.col("j")).alias("feature"),
                            "rows", "nulls", F.col("distinct_values").cast("long").alias("distinct_values"),
                            "min_value", "max_value", "mean_value"))
        out = one if out is None else out.unionByName(one)
    return out


def feature_cardinality(spark: SparkSession, data_dir: str, limit: int = 10_000) -> DataFrame:
    """Approximate distinct values per feature (HyperLogLog++, 2% relative error), flagged over ``limit``."""
    out = None
    for name in TABLES:
        df = _raw(spark, data_dir, name)
        cells = df.select(F.posexplode(ft.pack_features(ft.IMAGE_FEATURES)).alias("j", "v"))
        one = (cells.groupBy("j").agg(F.approx_count_distinct("v", 0.02).alias("distinct_values"))
                    .select(F.lit(name).alias("table_name"), F.format_string("f%03d", F.col("j")).alias("feature"),
                            F.col("distinct_values").cast("long").alias("distinct_values"),
                            (F.col("distinct_values") > limit).alias("over_limit")))
        out = one if out is None else out.unionByName(one)
    return out


def unseen_test_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test classes that never occur in training data, with their distinct test samples."""
    train = _raw(spark, data_dir, "feature_train").select("label").where(F.col("label").isNotNull()).distinct()
    test = (_raw(spark, data_dir, "feature_test").select("sample_id", "label")
            .where(F.col("label").isNotNull()).dropDuplicates(["sample_id"]))
    return (test.join(train, "label", "left_anti").groupBy("label")
                .agg(F.count("*").alias("test_rows")))


CHECKS = ("rows", "repeated_rows", "null_label", "null_feature", "unseen_label",
          "constant_features", "copied_features")


def copied_features(df: DataFrame, width: int, first_rows: int = 200) -> list[int]:
    """Features equal to some lower-index feature wherever both are non-null.

    A few rows rule out nearly all pairs of features, so the table is only searched for rows
    where one of the remaining pairs disagrees.
    """
    first = [[np.nan if v is None else v for v in r[0]] for r in df.select("features").limit(first_rows).collect()]
    x = np.array(first, float).reshape(-1, width)
    pairs = [(a, b) for a in range(width) for b in a + 1 + np.flatnonzero(~((x[:, a + 1:] != x[:, [a]]) & ~np.isnan(x[:, a + 1:]) & ~np.isnan(x[:, [a]])).any(axis=0))]
    if not pairs:
        return []
    listed = F.expr("array(" + ", ".join(f"struct({a} AS a, {b} AS b)" for a, b in pairs) + ")")
    differ = df.select(F.explode(F.filter(listed, lambda p: F.get("features", p.a) != F.get("features", p.b))).alias("pair")).distinct()
    return sorted({b for _, b in set(pairs) - {tuple(r.pair) for r in differ.collect()}})


def feature_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of the raw train and test tables: repeats, null labels and features,
    unseen test labels, constant and copied features."""
    layout = ft.IMAGE_FEATURES
    train_labels = (_raw(spark, data_dir, "feature_train").select("label")
                    .where(F.col("label").isNotNull()).distinct())
    out = []
    for name in TABLES:
        raw = _raw(spark, data_dir, name)
        stored = raw.count()
        distinct = ft.packed(raw, layout).persist()
        n_distinct = distinct.count()
        counts = distinct.agg(
            F.sum(F.col("label").isNull().cast("long")).alias("null_label"),
            F.sum(F.exists("features", lambda x: x.isNull()).cast("long")).alias("null_feature")).first()
        unseen = 0
        if name == "feature_test":
            unseen = (distinct.where(F.col("label").isNotNull())
                      .join(train_labels, "label", "left_anti").count())
        cells = distinct.select(F.posexplode("features").alias("j", "v")).where(F.col("v").isNotNull())
        constant = (cells.groupBy("j").agg(F.countDistinct("v").alias("k"))
                         .where(F.col("k") == 1).count())
        copied = len(copied_features(distinct, layout.num_features))
        distinct.unpersist()
        values = {"rows": stored, "repeated_rows": stored - n_distinct,
                  "null_label": counts["null_label"] or 0, "null_feature": counts["null_feature"] or 0,
                  "unseen_label": unseen, "constant_features": constant, "copied_features": copied}
        for check in CHECKS:
            if check == "unseen_label" and name != "feature_test":
                continue
            out.append((name, check, int(values[check])))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("check", T.StringType()),
                           T.StructField("count", T.LongType())])
    return spark.createDataFrame(out, schema)


def visual_word_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of the stored visual-word tables.

    A picture's second upload has its file name with a copy number. Copied words are found among
    words whose values give the same digest over all rows, and then compared row by row.
    """
    layout = ft.VISUAL_WORDS
    labels = _raw(spark, data_dir, "bow_train", layout).select("label").distinct()
    out = []
    for name in ("bow_train", "bow_val"):
        raw = _raw(spark, data_dir, name, layout)
        table = raw.select("file_name", "label", ft.pack_features(layout).alias("x"))
        picture = F.regexp_replace(F.regexp_replace("file_name", r"\.[^.]*\z", ""), r" copy \([0-9]+\)\z", "")
        uploads = table.groupBy(picture.alias("picture")).agg(F.count("*").alias("n")).agg(F.sum(F.col("n") - 1)).first()[0]
        rows = table.agg(F.count("*").alias("rows"), F.count_if(F.forall("x", lambda v: v == 0)).alias("all_zero"),
                         F.count_if(F.col("label").isNull()).alias("null_label")).first()
        words = (table.select("file_name", F.posexplode("x").alias("j", "v")).groupBy("j")
                 .agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.bit_xor(F.xxhash64("file_name", "v")).alias("digest"))
                 .orderBy("j").collect())
        first: dict[int, int] = {}
        alike = [(first[w["digest"]], w["j"]) for w in words if first.setdefault(w["digest"], w["j"]) != w["j"]]
        same = table.agg(*(F.bool_and(F.col("x")[a] == F.col("x")[b]) for a, b in alike)).first() if alike else []
        values = {"rows": rows["rows"], "repeated_uploads": uploads or 0, "all_zero": rows["all_zero"], "null_label": rows["null_label"],
                  "constant_features": sum(w["lo"] == w["hi"] for w in words), "copied_features": sum(map(bool, same))}
        if name == "bow_val":
            values["unseen_label"] = table.where("label IS NOT NULL").join(labels, "label", "left_anti").count()
        out += [(name, check, count) for check, count in values.items()]
    return spark.createDataFrame(out, "table_name string, check string, count long")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    """n valid train rows drawn uniformly without replacement, reproducible for a seed.

    Each row gets a pseudo-random key hashed from the seed and its id; the n smallest keys are
    kept with ``orderBy().limit()``, which Spark runs as a per-partition top-n and a final merge.
    """
    tables = ft.load_dir(spark, data_dir)
    key = F.xxhash64(F.lit(int(seed)), F.col("sample_id"))
    return (tables.split("train").select("sample_id", "label", key.alias("k"))
            .orderBy("k", "sample_id").limit(n).select("sample_id", "label"))
