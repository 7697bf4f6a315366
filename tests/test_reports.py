"""Reports on stored tables and jobs on tables with free column names, against plain versions."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pytest
from featsieve.operators.selection import SelectionInputs
from featsieve.plans import evaluation, features, images, selection
from featsieve.sources import feature_tables as ft


def test_model_drift_against_sql(spark, tmp_path):
    start, rng = datetime(2026, 3, 1), np.random.RandomState(3)
    rows = [(i, f"nb-{i % 2}", start + timedelta(hours=int(rng.randint(0, 900))), float(rng.randint(4)), float(rng.rand()),
             None if i % 5 == 0 else float(rng.randint(4))) for i in range(300)]
    rows += rows[:9]  # sent twice
    rows += [(1000 + d, "tree-1", start + timedelta(days=7 * d), float(d), 0.5, None) for d in range(2)]  # on a boundary, unlabelled
    schema = "prediction_id long, model_version string, predicted_at timestamp, prediction double, confidence double, label double"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "served_predictions.parquet"))
    got = {(r[0], r[1]): tuple(r[2:]) for r in evaluation.model_drift_report(spark, str(tmp_path)).collect()}
    served = f"CREATE VIEW served_predictions AS SELECT * FROM read_parquet('{tmp_path}/served_predictions.parquet/*.parquet')"
    with duckdb.connect() as con:
        con.execute(served)
        want = {(r[0], r[1]): r[2:] for r in con.execute(evaluation.MODEL_DRIFT_SQL).fetchall()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values)
    assert got["tree-1", 0] == (1, 0, None, 0.5, 0.0) and got["tree-1", 1] == (1, 0, None, 0.5, 1.0)


def test_visual_word_checks(spark, tmp_path):
    def row(name, label, **words):
        return (name, *(words.get(f"w{j:03d}", 0) for j in range(100)), label)

    train = [row("a.b.png", 1, w001=3, w005=3), row("a.b copy (2).png", 1, w001=3, w005=3), row("A.b.png", 2, w001=1, w005=1, w007=1), row("c.png", 2)]
    val = [row("d.png", None, w002=1), row("e.png", 9, w002=1), row("f.png", 1, w002=1)]
    for name, rows in (("bow_train", train), ("bow_val", val)):
        spark.createDataFrame(rows, ft.VISUAL_WORDS.schema()).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {(r[0], r[1]): r[2] for r in features.visual_word_checks(spark, str(tmp_path)).collect()}
    # in train 97 words are always 0, and w005 copies w001; in val w002 is always 1 and 99 words are always 0
    assert got == {("bow_train", "rows"): 4, ("bow_train", "repeated_uploads"): 1, ("bow_train", "all_zero"): 1, ("bow_train", "null_label"): 0,
                   ("bow_train", "constant_features"): 97, ("bow_train", "copied_features"): 97,
                   ("bow_val", "rows"): 3, ("bow_val", "repeated_uploads"): 0, ("bow_val", "all_zero"): 0, ("bow_val", "null_label"): 1,
                   ("bow_val", "constant_features"): 100, ("bow_val", "copied_features"): 98, ("bow_val", "unseen_label"): 1}


def test_pictures_are_decoded_once(spark, data_root):
    plan = images.image_pixels(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_selection_with_free_column_names(spark, small_tables, tmp_path):
    """The same rows under other column names, with text labels and without ids, give the same picks."""
    tables, layout, _, _ = small_tables
    names = ["height", "a b", "x.y", "label", "tick`s", "split"]
    for split in ("train", "test"):
        columns = [f"features[{j}] AS `{n.replace('`', '``')}`" for j, n in enumerate(names)]
        rows = tables.split(split).selectExpr(*columns, "CAST(label AS STRING) AS kind")
        rows.write.parquet(str(tmp_path / f"measures_{split}.parquet"))
    got = selection.select_labelled_table(spark, str(tmp_path), run_id="free-names").collect()
    want = SelectionInputs(tables).rank("mrmr", 3)
    assert [(r["rank"], r["feature"]) for r in got] == [(rank, names[j]) for rank, j, _ in want]
    assert [r["score"] for r in got] == pytest.approx([score for _, _, score in want])
