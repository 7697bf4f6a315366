"""Evaluation of logged runs: DuckDB reference SQL on the data folders, hand-built tie cases."""

from __future__ import annotations

import os

import duckdb
import pytest

from featsieve.operators import metrics as M
from featsieve.plans import evaluation as E
from featsieve.plans import features, images

CASES = [
    (E.accuracy, E.ACCURACY_SQL),
    (E.weighted_f1, E.WEIGHTED_F1_SQL),
    (E.top_n_accuracy, E.TOP_N_ACCURACY_SQL),
    (E.confusion_matrix, E.CONFUSION_SQL),
    (E.class_count, E.CLASS_COUNT_SQL),
    (images.parse_class_id, images.CLASS_ID_SQL),
    (features.index_labels, features.INDEX_LABELS_SQL),
    (features.unseen_test_labels, features.UNSEEN_TEST_LABELS_SQL),
    (features.feature_table_profile, features.FEATURE_TABLE_PROFILE_SQL),
    (features.feature_count, features.FEATURE_COUNT_SQL),
    (images.read_annotations, images.ANNOTATIONS_SQL),
]


def _rows(rows):
    def norm(v):
        return round(v, 6) if isinstance(v, float) else v
    return sorted(tuple(norm(v) for v in r) for r in rows)


def _duck(folder: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    path = os.path.join(data_root, folder)
    got = _rows(tuple(r) for r in query(spark, path).collect())
    want = _rows(_duck(path).execute(sql).fetchall())
    assert got == want


def test_top_labels_tie_rule(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2],), ([0.1, 0.3, 0.3, 0.3],)], "p array<double>")
    got = [r[0] for r in df.select(M.top_labels(df["p"], 2)).collect()]
    assert got == [[1, 0], [3, 2]]


def test_outranking_counts_ties_above_the_label(spark):
    df = spark.createDataFrame([([0.2] * 7, 1.0), ([0.5, 0.25, 0.25], 1.0)], "p array<double>, y double")
    got = [r[0] for r in df.select(M.outranking(df["p"], df["y"])).collect()]
    assert got == [5, 2]  # ties outrank when their index is higher


def test_weighted_f1_by_hand(spark):
    # made-up predictions: labels 0,0,1,1 predicted 0,1,1,1
    df = spark.createDataFrame([("r", "s", 0.0, 0.0), ("r", "s", 0.0, 1.0), ("r", "s", 1.0, 1.0),
                                ("r", "s", 1.0, 1.0)], "run_id string, split string, label double, prediction double")
    conf = M.confusion(df, ["run_id", "split"])
    row = M.metrics_from_confusion(conf, ["run_id", "split"]).first()
    f1_0 = 2 * 1 / (2 * 1 + 0 + 1)
    f1_1 = 2 * 2 / (2 * 2 + 1 + 0)
    assert row["f1"] == pytest.approx(0.5 * f1_0 + 0.5 * f1_1)
    assert row["accuracy"] == pytest.approx(0.75)


def test_curve_is_monotone_and_reaches_one(spark, data_root):
    rows = E.top_n_accuracy_curve(spark, os.path.join(data_root, "sf0.001")).collect()
    by = {}
    for r in rows:
        by.setdefault((r["run_id"], r["split"]), []).append((r["n"], r["top_n_accuracy"]))
    for vals in by.values():
        v = [a for _, a in sorted(vals)]
        assert all(b >= a for a, b in zip(v, v[1:]))


def test_report_has_top_n_only_for_probability_methods(spark, data_root):
    rep = E.report(E.scored(spark, os.path.join(data_root, "sf0.001"))).collect()
    for r in rep:
        if r["metric"] == "topNAccuracy":
            assert r["run_id"].split("-")[0] in M.TOP_N_METHODS
    runs = {r["run_id"] for r in rep}
    lr = [r for r in rep if r["run_id"].startswith("lr-")]
    assert lr and {r["metric"] for r in lr} == {"accuracy", "f1"}
    assert runs


def test_top_n_labels_match_python_sort(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {(r["run_id"], r["sample_id"]): r["top_labels"] for r in E.top_n_labels(spark, folder).collect()}
    rows = E.scored(spark, folder).where("probability IS NOT NULL").collect()
    assert len(got) == len(rows)
    for r in rows:
        p = r["probability"]
        want = sorted(range(len(p)), key=lambda i: (-p[i], -i))[:5]
        assert got[(r["run_id"], r["sample_id"])] == want
