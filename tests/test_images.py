"""Picture store: PNG decoding (all filter types), folder labels, annotations with odd lines."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from featsieve.operators import featurize as Z
from featsieve.plans import images as P


def test_store_queries_run_on_data(spark, data_root):
    folder = f"{data_root}/odd"
    pics = P.read_class_folders(spark, folder).collect()
    assert all(r["label"] is not None and r["n_channels"] in (1, 3) for r in pics)
    px = P.image_pixels(spark, folder).collect()
    assert all(len(r["pixels"]) == r["height"] * r["width"] * r["n_channels"] for r in px)
    shares = [r["share"] for r in P.image_class_balance(spark, folder).collect()]
    assert sum(shares) == pytest.approx(1.0)


def test_resized_pictures_are_passed_on_in_small_parts(monkeypatch):
    monkeypatch.setattr(Z, "VALUES_AT_ONCE", 100)
    batch = (pd.Series([np.full(48, i) for i in range(5)]), pd.Series([6] * 5), pd.Series([8] * 5), pd.Series([1] * 5))
    parts = list(Z._resize_udf(4, 4).func(iter([batch])))  # 48 values each
    assert [len(p) for p in parts] == [2, 2, 1]
    assert [(set(px), len(px)) for part in parts for px in part] == [({i}, 48) for i in range(5)]


def test_repeats_are_found_without_passing_pixels_on(spark, data_root):
    plan = P.repeated_pictures(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "digest" in plan and "pixels" not in plan
