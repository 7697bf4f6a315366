"""Labelled tables through comma-separated files. All values are made up for the tests."""

from __future__ import annotations

import pytest
from featsieve.operators.selection import SelectionInputs
from featsieve.sources import feature_tables as ft
from featsieve.sources import labelled_csv

LABELS = ["dog", "", None, " dog ", "a,b", 'say "hi"', '"', '""', "back\\slash\\", "\\", "line\nbreak", "cr\rlf\r\n", "007", "2024-01-01", "NaN", "null", "日本🎉", "\t", "#no comment", "dog", "'", "x\x00y", " ", "﻿", ","]


def test_every_value_comes_back(spark, tmp_path):
    rows = [(i, None if i % 4 == 3 else i / 7, label) for i, label in enumerate(LABELS)]
    rows += rows[:3]
    table = spark.createDataFrame(rows, "`a size` int, `b,\"c\"` double, `the kind` string")
    for per_file in (1000, 4):
        path = str(tmp_path / f"t{per_file}")
        labelled_csv.write(table.repartition(2), path, per_file)
        back = labelled_csv.read(spark, path)
        assert back.columns == table.columns
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(((float(a), *r) for a, *r in rows), key=repr)
    labelled_csv.write(table.coalesce(1), str(tmp_path / "one"))
    file = next((tmp_path / "one").glob("*.csv"))
    assert labelled_csv.read(spark, str(file)).count() == len(rows)


def test_unreadable_numbers_and_missing_features_are_refused(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("x,kind\n1.5,a\noops,b\n")
    with pytest.raises(Exception, match="oops|MALFORMED"):
        labelled_csv.read(spark, str(tmp_path / "bad.csv")).collect()
    (tmp_path / "narrow.csv").write_text("kind\na\n")
    with pytest.raises(ValueError, match="no feature"):
        labelled_csv.read(spark, str(tmp_path / "narrow.csv"))


def test_selection_starts_from_files(spark, tmp_path):
    rows = [(float(i % 3), float(i * 7 % 5), "abc"[i % 3]) for i in range(60)]
    for split, part in (("train", rows[:40]), ("test", rows[40:])):
        labelled_csv.write(spark.createDataFrame(part, "x double, noise double, kind string"), str(tmp_path / split))
    tables = ft.labelled_pair(*(labelled_csv.read(spark, str(tmp_path / s)) for s in ("train", "test")))
    assert SelectionInputs(tables).rank("mim", 1)[0][1] == 0


def test_repeated_rows_are_dropped_without_shuffling_features(spark, tmp_path):
    layout = ft.TableLayout(num_features=3)
    rows = [(i, float(i), None, 1.0, i % 2) for i in range(50)]
    table = spark.createDataFrame(rows + rows[:5] + rows[:1] * 20, layout.schema())
    table.repartition(4).write.parquet(str(tmp_path / "repeats"))
    spark.createDataFrame(rows, layout.schema()).write.parquet(str(tmp_path / "none"))
    for name in ("repeats", "none"):
        loaded = ft.packed(ft.read_table(spark, str(tmp_path / name), layout), layout)
        assert sorted(r.sample_id for r in loaded.collect()) == list(range(50))
        plan = loaded._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan, plan
    # rows that lie in no file are told apart by their id alone
    assert ft.packed(table, layout).count() == 50
