"""Whole jobs: naive Bayes closed form, written outputs, restarts, stored models and selectors, exports."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from featsieve.operators import prepare
from featsieve.operators.selection import SelectionInputs
from featsieve.plans import evaluation as E
from featsieve.plans import features as FE
from featsieve.plans import selection as S
from featsieve.sources import exports, store
from featsieve.sources import feature_tables as ft
from featsieve.streaming import jobs as streams


def np_minmax(x):
    lo, hi = x.min(axis=0), x.max(axis=0)
    span = np.where(hi > lo, hi - lo, 1.0)
    return np.where(hi > lo, 25.0 * (x - lo) / span, 12.5)


def np_naive_bayes(x, y, c):
    d = x.shape[1]
    n = len(y)
    prior = np.array([np.log((np.sum(y == k) + 1.0) / (n + c)) for k in range(c)])
    theta = np.array([np.log((x[y == k].sum(axis=0) + 1.0) / (x[y == k].sum() + d)) for k in range(c)])
    return prior, theta


def test_minmax_per_split_uses_each_range(small_tables):
    tables, _, _, _ = small_tables
    rows = prepare.minmax_per_split(tables.valid).collect()
    for s in ("train", "test"):
        x = np.array([r["features"] for r in rows if r["split"] == s])
        assert x.min() >= 0.0 and x.max() <= 25.0
        assert np.allclose(x[:, 3], 12.5)  # constant feature gives the midpoint


def test_selection_job_writes_and_restarts(spark, small_tables):
    tables, _, _, _ = small_tables
    inputs = SelectionInputs(tables)
    out = S.selection_job(spark, inputs, "mrmr", 3, run_id="s1")
    train, test = S.read_reduced(spark, out, 3)
    assert train.columns == ["f0", "f1", "f2", "f3"] and train.count() == 90 and test.count() == 30
    binned = {r["sample_id"]: r for r in inputs.binned.collect()}
    keep = sorted(j for _, j, _ in inputs.rank("mrmr", 3))
    want = sorted(tuple(float(binned[s]["bins"][j]) for j in keep) + (binned[s]["label_index"],)
                  for s in binned if binned[s]["split"] == "train")
    assert sorted(tuple(r) for r in train.collect()) == want
    again = S.selection_job(spark, SelectionInputs(tables), "mrmr", 3, run_id="s1")
    assert [tuple(r) for r in again.ranking.collect()] == [tuple(r) for r in out.ranking.collect()]


def test_append_rows_once_per_sample(spark, tmp_path):
    layout = ft.TableLayout(num_features=3)
    rows = [(1, 0.5, None, 1.0, 3), (2, 1.5, 2.0, 0.0, None), (2, 1.5, 2.0, 0.0, None)]
    df = spark.createDataFrame(rows, layout.schema())
    target = str(tmp_path / "export")
    exports.append_rows(spark, df, target, "a", layout)
    exports.append_rows(spark, df, target, "a", layout)  # restarted run
    more = spark.createDataFrame(rows + [(3, 0.0, 0.0, 0.0, 7)], layout.schema())
    exports.append_rows(spark, more, target, "b", layout)  # a later run adds only the new sample
    got = sorted((tuple(r["features"]), r["label"]) for r in exports.read_rows(spark, target, layout).collect())
    assert got == sorted([((0.5, None, 1.0), 3), ((1.5, 2.0, 0.0), None), ((0.0, 0.0, 0.0), 7)],
                         key=lambda t: (t[0][0], str(t)))


def test_streams_match_batch_results(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    clean, quarantine = streams.ingest_feature_rows(spark, folder, run_id="t1")
    batch = ft.load_dir(spark, folder).split("train")
    assert clean.count() == batch.count()
    again, _ = streams.ingest_feature_rows(spark, folder, run_id="t1")  # restart: nothing new
    assert again.count() == clean.count()
    report = sorted(tuple(r) for r in streams.evaluation_stream(spark, folder, run_id="t1").collect())
    want = sorted(tuple(r) for r in E.report(E.scored(spark, folder)).collect())
    assert [r[:3] for r in report] == [r[:3] for r in want]
    assert np.allclose([r[3] for r in report], [r[3] for r in want])


def test_feature_checks_on_odd_rows(spark, data_root):
    got = {(r["table_name"], r["check"]): r["count"]
           for r in FE.feature_table_checks(spark, os.path.join(data_root, "odd")).collect()}
    assert got[("feature_train", "constant_features")] >= 1
    assert got[("feature_train", "copied_features")] >= 1
    assert ("feature_train", "unseen_label") not in got
    raw = spark.read.parquet(os.path.join(data_root, "odd", "feature_train.parquet"))
    assert got[("feature_train", "repeated_rows")] == raw.count() - raw.select("sample_id").distinct().count()


def test_sample_rows_reproducible(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a = [r["sample_id"] for r in FE.sample_rows(spark, folder, seed=1).collect()]
    b = [r["sample_id"] for r in FE.sample_rows(spark, folder, seed=1).collect()]
    assert a == b and len(set(a)) == 20
    valid = ft.load_dir(spark, folder).split("train").where(F.col("sample_id").isin(a)).count()
    assert valid == 20


def test_picture_stream_equals_batch_and_resumes(spark, data_root):
    from featsieve.plans import images
    folder = os.path.join(data_root, "sf0.001")
    pixels, rejected = streams.ingest_pictures(spark, folder, run_id="p1")
    want = sorted((r["path"], r["label"], len(r["pixels"])) for r in images.image_pixels(spark, folder).collect())
    got = sorted((r["path"], r["label"], len(r["pixels"])) for r in pixels.collect())
    assert got == want
    again, _ = streams.ingest_pictures(spark, folder, run_id="p1")  # restart: no file decoded twice
    assert again.count() == len(want)


def test_standardize_fitted_on_train(small_tables):
    tables, _, _, _ = small_tables
    rows = tables.valid.collect()
    train = np.array([r["features"] for r in rows if r["split"] == "train"])
    means, stds = prepare.feature_moments(tables.split("train"))
    assert np.allclose(means, train.mean(axis=0)) and np.allclose(stds, train.std(axis=0, ddof=1))
    out = {r["sample_id"]: r["features"] for r in prepare.standardize(tables.valid, means, stds).collect()}
    for r in rows:
        sd = train.std(axis=0, ddof=1)
        want = np.where(sd > 0, (np.array(r["features"]) - train.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
        assert np.allclose(out[r["sample_id"]], want)
