"""Hard negatives against scoring all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from featsieve.llm import hard_negatives


def brute_force(rows, is_anchor, positives=5, negatives=5, percent=80):
    usable = {i: (label, v) for i, label, v in rows if label is not None and v is not None and None not in v}
    out = set()

    def score(a, b):
        return sum(int(x) * int(y) for x, y in zip(a, b))

    for a, (label, vector) in usable.items():
        if not is_anchor(a):
            continue
        others = sorted((-score(vector, v), i, own == label) for i, (own, v) in usable.items() if i != a)
        for minus, p, _ in [x for x in others if x[2]][:positives]:
            near = [x for x in others if not x[2] and percent * -minus <= 100 * -x[0] <= 100 * -minus]
            out |= {(a, p, r, i, -minus, -s) for r, (s, i, _) in enumerate(near[:negatives], 1)}
    return out


def test_negatives_equal_scoring_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 40, (6, 20))
    rows = [(i, int(rng.integers(3)), np.floor(centres[i % 6] + rng.normal(0, 10, 20)).tolist()) for i in range(300)]
    rows += [(i, i % 3, rows[7][2]) for i in range(300, 380)]  # one vector many times: all scores tie
    rows += [(400, None, rows[0][2]), (401, 1, None), (402, 1, [None, 1.0]), (403, 1, []), (405, 2, [3.0] * 5), (410, 1, [-1e6] * 20), (420, 1, [2.0**29] * 20)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<double>, score string").repartition(5)
    found = hard_negatives.mine(vectors, F.col("id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, lambda i: i % 10 == 0)
    repeated = hard_negatives.mine(vectors.union(vectors), F.col("id") % 10 == 0)
    assert {tuple(r) for r in repeated.collect()} == {tuple(r) for r in found.collect()}
    assert hard_negatives.mine(vectors.limit(0), F.col("id") % 10 == 0).count() == 0


def test_blocks_of_rows_and_queries_merge_to_the_same_matches(spark):
    rng = np.random.default_rng(6)
    rows = [(i, int(i % 2), rng.integers(-9, 9, 8).astype(float).tolist()) for i in range(200)]
    vectors = spark.createDataFrame(rows, "id long, label long, vector array<double>")
    queries = vectors.where("id < 20").selectExpr("id AS anchor_id", "-1L AS positive_id", "label", "vector", "CAST(NULL AS LONG) AS low", "CAST(40 AS LONG) AS high")
    whole, cut = (hard_negatives.best_matches(vectors, queries, False, 3, *sizes) for sizes in ((1 << 15, 1 << 15), (30, 7)))
    assert whole.count() == 60 and set(whole.collect()) == set(cut.collect())


def test_vectors_with_unusable_places_have_no_steps(spark):
    vectors = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)], "v array<float>")
    assert [r[0] for r in vectors.select(hard_negatives.whole_steps(F.col("v"))).collect()] == [[128.0, -1.0], None, None, None, None, []]
