"""Linear one-vs-rest models and the choice among classifiers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest

from featsieve.operators.models import ArrayToVector, LinearClassifier, LinearOneVsRest
from featsieve.operators.prepare import LabelIndex


@pytest.fixture(scope="module")
def vectors(small_tables):
    train = small_tables[0].split("train")
    return ArrayToVector().transform(LabelIndex.fit(train).apply(train)).coalesce(1).checkpoint()


@pytest.mark.parametrize("base", [LinearSVC, LogisticRegression])
def test_all_classes_at_once_predict_like_one_after_the_other(vectors, tmp_path, base):
    settings = {"classifier": base(maxIter=3, regParam=0.1), "featuresCol": "vec", "labelCol": "label_index"}
    LinearOneVsRest(**settings).fit(vectors).save(str(tmp_path / "linear"))
    found = LinearClassifier.load(str(tmp_path / "linear")).transform(vectors).select("sample_id", "prediction")
    expected = OneVsRest(**settings).fit(vectors).transform(vectors).select("sample_id", "prediction")
    assert sorted(found.collect()) == sorted(expected.collect())
    assert found.select("prediction").distinct().count() > 1
