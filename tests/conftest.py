"""Shared Spark session and small hand-built tables for the tests.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import tempfile

import numpy as np
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    scratch = tempfile.mkdtemp(prefix="featsieve-tests-")
    session = (SparkSession.builder.master("local[4]").appName("featsieve-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def planted_rows(n: int = 120, d: int = 6, seed: int = 7):
    """Made-up labelled rows: features 0 and 1 decide the class, 2 copies 0, 3 is constant, rest noise."""
    rng = np.random.RandomState(seed)
    x = rng.normal(size=(n, d)).round(3)
    x[:, 2] = x[:, 0]
    x[:, 3] = 1.0
    y = (x[:, 0] > 0).astype(int) + 2 * (x[:, 1] > 0.3).astype(int)
    return x, y


@pytest.fixture(scope="session")
def small_tables(spark):
    """A small train/test pair in the raw layout (6 features) with odd rows:
    a repeated row, a null feature, a null label and a test label unseen in train."""
    from featsieve.sources import feature_tables as ft
    layout = ft.TableLayout(num_features=6)
    x, y = planted_rows()
    rows = [tuple([int(i)] + [float(v) for v in x[i]] + [int(y[i]) + 10]) for i in range(len(y))]
    train_rows = rows[:90] + [rows[5]]  # row 5 appears twice (identical copy)
    train_rows.append(tuple([1000] + [None, 1.0, 1.0, 1.0, 1.0, 1.0] + [10]))  # null feature
    train_rows.append(tuple([1001] + [0.5] * 6 + [None]))  # null label
    test_rows = rows[90:] + [tuple([2000] + [0.1] * 6 + [99])]  # class never seen in train
    schema = layout.schema()
    train = spark.createDataFrame(train_rows, schema)
    # test columns in another order: id, label, then features
    test = spark.createDataFrame(test_rows, schema).select("sample_id", "label", *layout.feature_cols)
    return ft.validate(train, test, layout), layout, x, y
