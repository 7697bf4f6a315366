"""Binning, information criteria, chi-square and ReliefF against NumPy brute force."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from featsieve.operators import information, prepare
from featsieve.operators.relieff import relieff_weights
from featsieve.operators.selection import SelectionInputs


def np_cuts(col: np.ndarray, bins: int = 10) -> list[float]:
    v = np.sort(col)
    n = len(v)
    return sorted({float(v[math.ceil(i * n / bins) - 1]) for i in range(1, bins)})


def np_entropy(*cols) -> float:
    keys = list(zip(*cols))
    n = len(keys)
    _, counts = np.unique(np.array(keys), axis=0, return_counts=True)
    p = counts / n
    return float(-(p * np.log2(p)).sum())


def collect_valid(inputs: SelectionInputs):
    rows = sorted(inputs.base.select("split", "sample_id", "label_index", "features").collect(),
                  key=lambda r: r["sample_id"])
    x = np.array([r["features"] for r in rows], dtype=float)
    y = np.array([r["label_index"] for r in rows])
    split = np.array([r["split"] for r in rows])
    ids = np.array([r["sample_id"] for r in rows])
    return x, y, split, ids


@pytest.fixture(scope="module")
def inputs(small_tables):
    tables, layout, _, _ = small_tables
    return SelectionInputs(tables)


def test_validation_quarantines_odd_rows(small_tables):
    tables, _, _, _ = small_tables
    reasons = {r["sample_id"]: r["reason"] for r in tables.quarantine.collect()}
    assert reasons == {1000: "null_feature", 1001: "null_label", 2000: "unseen_label"}
    counts = {r["split"]: r["count"] for r in tables.valid.groupBy("split").count().collect()}
    assert counts == {"train": 90, "test": 30}


def test_test_columns_resolved_by_name(small_tables):
    tables, _, x, _ = small_tables
    row = tables.valid.where("sample_id = 95").first()
    assert np.allclose(row["features"], x[95])


def test_label_index_by_frequency_then_text(spark):
    df = spark.createDataFrame([(v,) for v in [9, 9, 10, 10, 2, 3, 3, 3]], "label int")
    idx = prepare.LabelIndex.fit(df)
    assert idx.labels == [3, 10, 9, 2]  # 10 precedes 9 as text at equal counts


def test_exact_cuts_match_sorting(inputs):
    x, _, split, _ = collect_valid(inputs)
    train = x[split == "train"]
    for j in range(x.shape[1]):
        assert inputs.cuts[j] == pytest.approx(np_cuts(train[:, j]))


def test_exact_cuts_survive_a_narrow_sketch(spark, inputs):
    train = inputs.base.where("split = 'train'").select("features")
    wide = prepare.exact_cuts(train, 10, width=6, accuracy=10_000)
    narrow = prepare.exact_cuts(train, 10, width=6, accuracy=4)
    assert wide == narrow


def test_bins_count_cuts_at_or_below(inputs):
    x, _, _, ids = collect_valid(inputs)
    got = {r["sample_id"]: r["bins"] for r in inputs.binned.collect()}
    for i, sid in enumerate(ids):
        want = [sum(c <= x[i, j] for c in inputs.cuts[j]) for j in range(x.shape[1])]
        assert got[sid] == want


def test_relevance_and_chi_square(inputs):
    _, y, _, ids = collect_valid(inputs)
    bins = {r["sample_id"]: r["bins"] for r in inputs.binned.collect()}
    b = np.array([bins[s] for s in ids])
    rel = inputs.relevance
    for j in range(b.shape[1]):
        mi = np_entropy(b[:, j]) + np_entropy(y) - np_entropy(b[:, j], y)
        assert rel.mi[j] == pytest.approx(mi, abs=1e-9)
    assert rel.mi[3] == pytest.approx(0.0, abs=1e-12)  # constant feature
    n = len(y)
    for j, stat, dof, p in information.chi_square(inputs.binned, width=6):
        tab = {}
        for bv, yv in zip(b[:, j], y):
            tab[(bv, yv)] = tab.get((bv, yv), 0) + 1
        rt = {k: sum(v for (bb, _), v in tab.items() if bb == k) for k in set(b[:, j])}
        ct = {k: sum(v for (_, yy), v in tab.items() if yy == k) for k in set(y)}
        want = n * (sum(o * o / (rt[bb] * ct[yy]) for (bb, yy), o in tab.items()) - 1)
        assert stat == pytest.approx(want, rel=1e-9, abs=1e-9)
        assert dof == (len(rt) - 1) * (len(ct) - 1)
        assert 0.0 <= p <= 1.0


def brute_greedy(b: np.ndarray, y: np.ndarray, method: str, k: int) -> list[int]:
    d = b.shape[1]
    hy = np_entropy(y)
    rel = [np_entropy(b[:, j]) + hy - np_entropy(b[:, j], y) for j in range(d)]

    def red(j, s):
        return np_entropy(b[:, j]) + np_entropy(b[:, s]) - np_entropy(b[:, j], b[:, s])

    def cond(j, s):
        return np_entropy(b[:, j], y) + np_entropy(b[:, s], y) - np_entropy(b[:, j], b[:, s], y) - hy

    chosen: list[int] = []
    while len(chosen) < k:
        best, best_j = None, None
        for j in range(d):
            if j in chosen:
                continue
            if not chosen or method == "mim":
                score = rel[j]
            elif method == "mifs":
                score = rel[j] - sum(red(j, s) for s in chosen)
            elif method == "mrmr":
                score = rel[j] - np.mean([red(j, s) for s in chosen])
            elif method == "jmi":
                score = rel[j] - np.mean([red(j, s) - cond(j, s) for s in chosen])
            elif method == "icap":
                score = rel[j] - sum(max(0.0, red(j, s) - cond(j, s)) for s in chosen)
            else:
                score = rel[j] - max(red(j, s) - cond(j, s) for s in chosen)
            score = round(score, 9)
            if best is None or score > best:
                best, best_j = score, j
        chosen.append(best_j)
    return chosen


@pytest.mark.parametrize("method", list(information.GREEDY_METHODS))
def test_greedy_criteria_match_brute_force(inputs, method):
    _, y, _, ids = collect_valid(inputs)
    bins = {r["sample_id"]: r["bins"] for r in inputs.binned.collect()}
    b = np.array([bins[s] for s in ids])
    got = [j for _, j, _ in inputs.rank(method, 5)]
    assert got == brute_greedy(b, y, method, 5)


def test_greedy_properties(inputs):
    res = inputs.rank_greedy(list(information.GREEDY_METHODS), 5)
    firsts = {v[0][1] for v in res.values()}
    assert len(firsts) == 1  # every criterion starts from the most relevant feature
    assert [j for _, j, _ in res["cmim"]] == [j for _, j, _ in res["if"]]
    prefix = [j for _, j, _ in inputs.rank("mrmr", 4)]
    assert prefix == [j for _, j, _ in res["mrmr"]][:4]


def test_mifs_with_beta_zero_is_mim(inputs):
    res = information.greedy_select(inputs.binned, ["mifs", "mim"], 5, rel=inputs.relevance, beta=0.0)
    assert [j for _, j, _ in res["mifs"]] == [j for _, j, _ in res["mim"]]


def brute_relieff(z: np.ndarray, y: np.ndarray, ids: np.ndarray, discrete: bool, k: int = 5) -> np.ndarray:
    n, d = z.shape
    if not discrete:
        rng = z.max(axis=0) - z.min(axis=0)
        scale = np.where(rng > 0, 1.0 / np.where(rng > 0, rng, 1), 0.0)
        z = z * scale
    share = {c: np.mean(y == c) for c in set(y)}
    w = np.zeros(d)
    anchors = [i for i in range(n) if ids[i] % 10 == 1]
    for a in anchors:
        diff = (z != z[a]).astype(float) if discrete else np.abs(z - z[a])
        dist = np.round(diff.sum(axis=1), 9)
        for c in sorted(set(y)):
            cand = [i for i in range(n) if y[i] == c and i != a]
            cand.sort(key=lambda i: (dist[i], ids[i]))
            near = cand[:k]
            if not near:
                continue
            mean = diff[near].mean(axis=0)
            if c == y[a]:
                w -= mean
            else:
                w += share[c] / (1 - share[y[a]]) * mean
    return w / len(anchors)


@pytest.mark.parametrize("discrete", [False, True])
def test_relieff_matches_brute_force(spark, inputs, discrete):
    x, y, _, ids = collect_valid(inputs)
    if discrete:
        bins = {r["sample_id"]: r["bins"] for r in inputs.binned.collect()}
        z = np.array([bins[s] for s in ids], dtype=float)
        got = relieff_weights(inputs.binned, col="bins", discrete=True, width=6)
    else:
        z = x
        got = relieff_weights(inputs.base, col="features", discrete=False, width=6)
    want = brute_relieff(z, y, ids, discrete)
    assert np.allclose(got, want, atol=1e-9)


def test_relieff_blocks_do_not_change_weights(inputs):
    one = relieff_weights(inputs.base, col="features", width=6)
    for rows, anchors in ((7, 3), (40, 1), (1000, 1000)):  # classes cut into many blocks, some, and none
        many = relieff_weights(inputs.base, col="features", width=6, block_rows=rows, block_anchors=anchors)
        assert np.allclose(one, many, atol=1e-12)


def test_pairwise_redundancy_matches_brute_force(inputs):
    _, y, _, ids = collect_valid(inputs)
    bins = {r["sample_id"]: r["bins"] for r in inputs.binned.collect()}
    b = np.array([bins[s] for s in ids])
    got = {(r["a"], r["b"]): (r["mi_bits"], r["cond_mi_bits"])
           for r in information.pairwise_redundancy(inputs.binned, inputs.relevance).collect()}
    hy = np_entropy(y)
    assert len(got) == 15
    for a, c in combinations(range(6), 2):
        mi = np_entropy(b[:, a]) + np_entropy(b[:, c]) - np_entropy(b[:, a], b[:, c])
        cmi = np_entropy(b[:, a], y) + np_entropy(b[:, c], y) - np_entropy(b[:, a], b[:, c], y) - hy
        assert got[(a, c)][0] == pytest.approx(mi, abs=1e-9)
        assert got[(a, c)][1] == pytest.approx(cmi, abs=1e-9)
    assert got[(0, 2)][0] == pytest.approx(np_entropy(b[:, 0]), abs=1e-9)  # a copied feature


def test_pca_projects_without_centring(inputs):
    x, _, _, ids = collect_valid(inputs)
    reduced, _ = inputs.reduced("pca", 2)
    got = {r["sample_id"]: r["selected"] for r in reduced.collect()}
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    axes = vecs[:, np.argsort(vals)[::-1][:2]]
    want = x @ axes
    g = np.array([got[s] for s in ids])
    for c in range(2):
        assert np.allclose(np.abs(g[:, c]), np.abs(want[:, c]), atol=1e-6)


def test_approximate_bins_stay_within_one_bin(inputs):
    approx = SelectionInputs(inputs.tables, exact_bins=False)
    exact = {r["sample_id"]: r["bins"] for r in inputs.binned.collect()}
    for r in approx.binned.collect():
        assert max(abs(a - b) for a, b in zip(r["bins"], exact[r["sample_id"]])) <= 1


@pytest.mark.parametrize("discrete", [False, True])
def test_nearest_rows_equal_sorting_all_distances(discrete):
    from featsieve.operators.relieff import distances, nearest
    rng = np.random.RandomState(5)
    for n, k in ((40, 3), (3, 5), (5, 5)):
        rows, anchors = rng.randint(0, 4, size=(n, 6)).astype(float), rng.randint(0, 4, size=(9, 6)).astype(float)  # many ties
        every = distances(anchors, rows, discrete)
        to_pivot, from_pivot = distances(anchors, rows[:1], discrete), distances(rows, rows[:1], discrete)
        bounds = np.abs(to_pivot - from_pivot.T)
        bounds[0, 1] = np.inf  # a pair that doesn't count
        a, r, dist = nearest(anchors, rows, bounds, k, discrete)
        for i in range(9):
            want = sorted((every[i, j], j) for j in range(n) if (i, j) != (0, 1))[:k]
            assert list(zip(dist[a == i], r[a == i])) == want


def test_search_by_cells_equals_sorting_all_distances():
    from featsieve.operators.relieff import Points, compact_cells, distances, folded, nearest_by_cells, rough_copies
    rng = np.random.RandomState(6)
    rows = rng.lognormal(size=(700, 12)) * np.r_[[8.0] * 3, [0.1] * 9]
    rows = np.concatenate([rows, rows[:300], rows[:1] * 1000])  # copies tie, and one row is far from all others
    anchors = np.concatenate([rows[[0, 5, 1000]], rng.lognormal(size=(150, 12))])
    ids, own_ids = np.arange(len(rows)) * 2, np.r_[0, 10, 2000, np.arange(150) * 2 + 1]
    quick, own_quick, rounding = folded(rows, anchors)
    rough, own_rough, rough_rounding = rough_copies(rows, anchors)
    a, r, dist = nearest_by_cells(Points(own_ids, anchors, own_quick, own_rough), compact_cells(own_quick, 16),
                                  Points(ids, rows, quick, rough), rounding, rough_rounding, 5)
    every = np.round(distances(anchors, rows, False), 9)
    for i in range(len(anchors)):
        want = sorted((every[i, j], j) for j in range(len(rows)) if ids[j] != own_ids[i])[:5]
        assert list(r[a == i]) == [j for _, j in want]
        assert dist[a == i] == pytest.approx([d for d, _ in want], abs=1e-9)


def test_steps_tell_near_rows_though_all_are_about_equally_far():
    from featsieve.operators.relieff import count_steps, distances, in_steps, whole_steps
    rng = np.random.RandomState(4)
    rows, anchors = (rng.uniform(size=(n, 90)) for n in (1500, 30))
    rows[7, 3] = anchors[2, 5] = 5000.0  # a single huge value must not make the steps coarse
    grid = whole_steps(rows)
    (steps, hidden), (own_steps, own_hidden) = in_steps(rows, *grid), in_steps(anchors, *grid)
    apart = count_steps(own_steps, steps) * grid[2]
    room = (own_hidden[:, None] + hidden) * grid[2]
    cut = [np.clip(t, *grid[:2]) for t in (rows, anchors)]
    assert (np.abs(apart - distances(cut[1], cut[0], False)) <= room + 1e-9).all()
    assert (apart - room <= np.sort(apart + room, axis=1)[:, 4:5]).mean() < 0.02


def test_lowest_counts_equal_sorting_all_counts():
    from featsieve.operators.relieff import lowest_counts
    counts = np.random.RandomState(4).randint(0, 9, size=(6, 400)).astype(np.int16)
    counts[1, :397] = np.iinfo(np.int16).max  # only three count
    for n in (400, 30, 3):
        a, r, count = lowest_counts(counts[:, -n:], 5)
        for i in range(6):
            assert list(zip(count[a == i], r[a == i])) == sorted((c, j) for j, c in enumerate(counts[i, -n:]) if c < 9)[:5]


def test_chi_square_tail_known_values():
    from featsieve.functions.stats import chi2_sf
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(10.0, 5) == pytest.approx(0.0752352461, rel=1e-8)
    assert chi2_sf(0.5, 3) == pytest.approx(0.9188914117, rel=1e-8)
    assert chi2_sf(5.0, 0) == 1.0


def test_pair_sums_with_many_classes(spark):
    rng = np.random.RandomState(3)
    bins, y = rng.randint(0, 12, size=(400, 3)), rng.randint(0, 30_000, size=400)
    table = spark.createDataFrame([(b.tolist(), float(c)) for b, c in zip(bins, y)], "bins array<int>, label_index double").repartition(3)
    for r in information.pair_sums(table, [0, 2], information.relevance(table)).collect():
        for got, cols in ((r.js, ()), (r.jsy, (y,))):
            counts = np.unique(np.column_stack([bins[:, r.s], bins[:, r.j], *cols]), axis=0, return_counts=True)[1]
            assert got == pytest.approx(float(np.sum(counts * np.log2(counts))), abs=1e-9)


@pytest.mark.parametrize("discrete", [False, True])
def test_quick_bounds_leave_few_pairs_to_compare(discrete):
    from featsieve.operators.relieff import add_gaps, count_differing, distances, folded, packed_bits
    rng = np.random.RandomState(8)
    # a few features vary most, as in tables with some very large values; one is constant
    rows, anchors = (rng.lognormal(size=(n, 70)) * np.r_[[8.0] * 4, [0.02] * 65, 0.0] for n in (900, 20))
    if discrete:
        rows, anchors = (np.floor(t * 40) % 7 for t in (rows, anchors))
        values = np.unique(np.concatenate([rows, anchors]))
        bounds = count_differing(packed_bits(anchors, values), packed_bits(rows, values))
        assert np.array_equal(bounds, distances(anchors, rows, True))
    else:
        bounds = add_gaps(*folded(rows, anchors)[1::-1], folded(rows, anchors)[2])
        every = distances(anchors, rows, False)
        assert (bounds <= every).all()
        assert (bounds <= np.sort(every, axis=1)[:, 4:5]).mean() < 0.05


def test_pair_counts_leave_a_task_in_small_batches():
    rng = np.random.default_rng(3)
    x, y = rng.integers(0, 10, (500, 40)), rng.integers(0, 7, 500)
    seen = set()
    for batch in information.packed_counts(x, y, list(range(40)), 10, 7, later_only=True):
        assert 0 < batch.num_rows <= information.FEATURES_PER_GROUP
        for row in batch.to_pylist():
            seen.add((row["s"], row["j"]))
            assert sum(row["counts"]) == 500
            assert len(row["codes"]) == len(set(zip(x[:, row["s"]], x[:, row["j"]], y)))
    assert seen == set(combinations(range(40), 2))
