"""ReliefF feature weights, continuous or discrete, by an exact nearest-neighbour join.

For every anchor row a (here: rows whose id is 1 modulo 10) take its K nearest rows of its
own class (hits, itself excluded) and of every other class (misses); distance is the sum of
per-feature differences, rounded to 9 decimals, ties to the lower id.  Then::

    W[j] = mean over anchors of ( - mean diff(j, a, hits)
                                  + sum over classes c != y(a) of
                                        P(c) / (1 - P(y(a))) * mean diff(j, a, misses in c) )

``diff`` is ``|a_j - b_j| / range_j`` (0 for a constant feature) on continuous data, and
``a_j != b_j`` on binned data.

The search is quadratic by definition.  Rows are dealt into blocks by class, anchors into blocks
of their own, and each task compares one block with one other.  Within a task, a quick bound from
below is taken for every pair, and only rows that can still be among the K nearest are compared in
full.  On binned data differing features are counted on packed bits, which is the distance itself.
On continuous data all features are compared in small whole numbers, and in large classes whole cells
of near rows are ruled out at once; in small classes the bound adds up the features that vary most and
a few sums of the others (triangle inequality).

A class that lies in one block is settled there: the task adds up its weighted differences, and
only one vector of sums leaves it.  A larger class is cut into several blocks, whose best
candidates are merged by a window and joined with their vectors.  Neither anchors nor neighbours
pass through the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featsieve.functions.arrays import lit_doubles
from featsieve.operators.prepare import feature_ranges
from featsieve.session import max_broadcast_rows, persist

#: Share of all variation that is compared feature by feature in the quick bound, and sums for the rest.
SINGLE_SHARE = 0.75
SUMS = 4
#: Pairs bounded at once, and differences held at once when vectors are compared: what fits a core's cache.
PAIRS_AT_ONCE = 1 << 17
CELLS_AT_ONCE = 1 << 16
#: Rows in a cell of near ones, and the sizes from which a class is searched in whole steps and for cells of near anchors.
CELL_ROWS = 64
SOME_ROWS = 1 << 7
MANY_ROWS = 1 << 11
FOUND = "anchor_id long, anchor_class double, cand_class double, cand_id long, dist double, sums array<double>"


def deal_classes(sizes: dict[float, int], block_rows: int) -> tuple[dict[float, tuple[int, int]], int]:
    """First block and number of blocks of every class, and the number of all blocks.

    Small classes share a block and are never cut; one with more than ``block_rows`` rows has
    blocks of its own.
    """
    places, block, used = {}, 0, 0
    for label, n in sorted(sizes.items()):
        if used and used + n > block_rows:
            block, used = block + 1, 0
        pieces = math.ceil(n / block_rows)
        places[label] = (block, pieces)
        block, used = (block + pieces, 0) if pieces > 1 else (block, used + n)
    return places, block + 1


def differences(a: np.ndarray, b: np.ndarray, discrete: bool) -> np.ndarray:
    if discrete:
        return (a != b).astype(np.float64)
    out = a - b
    return np.abs(out, out=out)


def distances(a: np.ndarray, b: np.ndarray, discrete: bool) -> np.ndarray:
    """Distance of each row of ``a`` and each of ``b``."""
    out = np.empty((len(a), len(b)))
    step = max(1, CELLS_AT_ONCE // max(1, b.size))
    for at in range(0, len(a), step):
        out[at:at + step] = differences(a[at:at + step, None], b[None], discrete).sum(axis=2)
    return out


def packed_bits(z: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the values in ``values`` as bits: one plane per binary digit, 64 features a word, then rows."""
    places = np.searchsorted(values, z)
    words = -(-z.shape[1] // 64)
    planes = np.zeros((max(1, (len(values) - 1).bit_length()), len(z), words * 8), np.uint8)
    for digit, plane in enumerate(planes):
        bits = np.packbits((places >> digit & 1).astype(np.uint8), axis=1)
        plane[:, :bits.shape[1]] = bits
    return np.ascontiguousarray(planes.view(np.uint64).transpose(0, 2, 1))


def count_differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing features of each pair of rows of two :func:`packed_bits`."""
    out = np.zeros((a.shape[2], b.shape[2]), np.int16 if a.shape[1] < 512 else np.int32)
    differ, digit = np.empty(out.shape, np.uint64), np.empty(out.shape, np.uint64)
    for word in range(a.shape[1]):
        np.bitwise_xor(a[0, word, :, None], b[0, word], out=differ)
        for plane in range(1, len(a)):
            np.bitwise_xor(a[plane, word, :, None], b[plane, word], out=digit)
            np.bitwise_or(differ, digit, out=differ)
        out += np.bitwise_count(differ)
    return out


def folded(rows: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Both tables with the less varying features summed up, and what rounding can add to a distance.

    The result has a row for each single feature or sum.
    """
    centre = rows.mean(axis=0)
    rows, anchors = rows - centre, anchors - centre
    spread = np.abs(rows).mean(axis=0)
    order = np.argsort(-spread, kind="stable")
    single = int(np.searchsorted(np.cumsum(spread[order]), SINGLE_SHARE * spread.sum())) + 1
    groups = [order[i:i + 1] for i in range(min(single, len(order)))] + [g for i in range(SUMS) if len(g := order[single + i::SUMS])]
    largest = max(np.abs(t).sum(axis=1).max() for t in (rows, anchors))
    a, b = (np.stack([t[:, g].sum(axis=1) for g in groups]).astype(np.float32) for t in (rows, anchors))
    return a, b, float(largest) * (len(groups) + 2) * float(np.finfo(np.float32).eps)


def add_gaps(a: np.ndarray, b: np.ndarray, rounding: float) -> np.ndarray:
    """At most the distance of each pair of rows of two :func:`folded` tables."""
    out = np.full((a.shape[1], b.shape[1]), -rounding, np.float32)
    gap = np.empty_like(out)
    for own, other in zip(a, b):
        np.subtract(own[:, None], other, out=gap)
        np.abs(gap, out=gap)
        out += gap
    return out


def pair_distances(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, discrete: bool) -> np.ndarray:
    """Distance of row ``i`` of ``a`` and row ``j`` of ``b``, for each pair of places."""
    out = np.empty(len(i))
    step = max(1, CELLS_AT_ONCE // max(1, a.shape[1]))
    for at in range(0, len(i), step):
        out[at:at + step] = differences(a[i[at:at + step]], b[j[at:at + step]], discrete).sum(axis=1)
    return np.round(out, 9)


def nearest(anchors: np.ndarray, rows: np.ndarray, bounds: np.ndarray, k: int, discrete: bool
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of anchors, places of their ``k`` nearest rows and the distances; earlier rows win ties.

    ``bounds`` is at most the distance of each pair, and infinite for pairs that don't count.
    """
    k, n = min(k, len(rows)), len(rows)
    pieces = 4 * k
    if n < 4 * pieces:
        likely = np.argpartition(bounds, k - 1, axis=1)[:, :k]
    else:  # the lowest bound of each piece of the rows
        size = n // pieces
        likely = bounds[:, :size * pieces].reshape(len(anchors), pieces, size).argmin(axis=2) + np.arange(pieces) * size
    reach = pair_distances(anchors, rows, np.repeat(np.arange(len(anchors)), likely.shape[1]), likely.ravel(), discrete).reshape(likely.shape)
    reach[np.isinf(np.take_along_axis(bounds, likely, axis=1))] = np.inf
    reach = np.partition(reach, k - 1, axis=1)[:, k - 1] + 1e-8
    limit = np.nextafter(reach.astype(bounds.dtype), np.inf, dtype=bounds.dtype)
    a, r = np.divmod(np.flatnonzero((bounds <= limit[:, None]) & (bounds < np.inf)), n)
    if not discrete and len(a) > len(rows):  # in single precision first, with room for its rounding
        centre = rows.mean(axis=0)
        rough_anchors, rough_rows = (anchors - centre).astype(np.float32), (rows - centre).astype(np.float32)
        largest = max(np.abs(t).sum(axis=1).max() for t in (rough_anchors, rough_rows))
        near = pair_distances(rough_anchors, rough_rows, a, r, discrete) <= reach[a] + float(largest) * rows.shape[1] * 2.0 ** -22
        a, r = a[near], r[near]
    dist = pair_distances(anchors, rows, a, r, discrete)
    near = dist <= reach[a]
    a, r, dist = a[near], r[near], dist[near]
    order = np.lexsort((r, dist, a))
    a, r, dist = a[order], r[order], dist[order]
    first = np.arange(len(a)) - np.searchsorted(a, a) < k
    return a[first], r[first], dist[first]


def compact_cells(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Places of the points (columns) in cells of at most ``size`` near ones, by halving where they spread most."""
    cells, rest = [], [np.arange(points.shape[1])]
    while rest:
        cell = rest.pop()
        if len(cell) <= size:
            cells.append(cell)
            continue
        own = points[:, cell]
        order = np.argpartition(own[own.std(axis=1).argmax()], len(cell) // 2)
        rest += [cell[order[:len(cell) // 2]], cell[order[len(cell) // 2:]]]
    return cells


def gaps_to_cells(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """At most the distance of each point and any point of each cell, from the cells' lowest and highest values."""
    out = np.zeros((points.shape[1], low.shape[1]), np.float32)
    for own, lowest, highest in zip(points, low, high):
        out += np.maximum(np.maximum(lowest - own[:, None], own[:, None] - highest), 0)
    return out


def rough_copies(rows: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Both tables in single precision, and what rounding can add to a distance."""
    centre = rows.mean(axis=0)
    a, b = (rows - centre).astype(np.float32), (anchors - centre).astype(np.float32)
    return a, b, float(max(np.abs(t).sum(axis=1).max() for t in (a, b))) * rows.shape[1] * 2.0 ** -22


def whole_steps(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, type]:
    """Lowest and highest value of each feature in nearly all rows, a step for all of them, and a type for sums of steps."""
    size = np.abs(rows).mean(axis=0)
    far = (np.abs(rows) / np.where(size > 0, size, 1)).max(axis=1)
    usual = rows[far <= np.partition(far, at := len(far) - 1 - len(far) // 256)[at]]
    low, high = usual.min(axis=0), usual.max(axis=0)
    kind = np.int16 if len(low) <= 1 << 14 else np.int32
    return low, high, float((high - low).sum(dtype=float)) / (np.iinfo(np.int16).max - min(len(low), 1 << 14)) or 1.0, kind


def in_steps(rows: np.ndarray, low: np.ndarray, high: np.ndarray, step: float, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Values cut to their range as numbers of steps, a row for each feature, and how many steps rounding hides in each row."""
    exact = (np.clip(rows, low, high) - low) / np.float32(step)
    whole = np.rint(exact)
    return np.ascontiguousarray(whole.T.astype(kind)), np.abs(exact - whole).sum(axis=1, dtype=float)


def count_steps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Steps between each pair of rows of two tables from :func:`in_steps`."""
    out = np.zeros((a.shape[1], b.shape[1]), a.dtype)
    size = max(1, PAIRS_AT_ONCE // max(1, b.shape[1]))
    for at in range(0, len(out), size):
        part = out[at:at + size]
        gap = np.empty_like(part)
        for own, other in zip(a[:, at:at + size, None], b):
            np.subtract(own, other, out=gap)
            np.abs(gap, out=gap)
            np.add(part, gap, out=part)
    return out


def kth_at_most(counts: np.ndarray, k: int) -> np.ndarray:
    """For each row of ``counts`` no less than its ``k``-th lowest value, from the lowest ones of some pieces."""
    pieces = 16 * k
    if counts.shape[1] >= 2 * pieces:
        counts = counts[:, :counts.shape[1] // pieces * pieces].reshape(len(counts), -1, pieces).min(axis=1)
    if counts.shape[1] < k:
        return np.full(len(counts), np.iinfo(counts.dtype).max, counts.dtype)
    return np.partition(counts, k - 1, axis=1)[:, k - 1]


def lowest_counts(counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of anchors (rows), places of their ``k`` lowest counts and these; earlier ones win ties, and the type's highest value doesn't count."""
    a, r = np.divmod(np.flatnonzero(counts <= kth_at_most(counts, k)[:, None]), counts.shape[1])
    count = counts[a, r]
    order = np.lexsort((count, a))
    order = order[count[order] < np.iinfo(counts.dtype).max]
    a, r, count = a[order], r[order], count[order]
    first = np.arange(len(a)) - np.searchsorted(a, a) < k
    return a[first], r[first], count[first].astype(float)


@dataclass
class Points:
    """Rows for :func:`nearest_by_cells`: ids, vectors, and their :func:`folded` and :func:`rough_copies` forms."""

    ids: np.ndarray
    z: np.ndarray
    quick: np.ndarray
    rough: np.ndarray

    def of(self, places: np.ndarray) -> Points:
        return Points(self.ids[places], self.z[places], np.ascontiguousarray(self.quick[:, places]), self.rough[places])


def nearest_by_cells(anchors: Points, parts: list[np.ndarray], rows: Points, rounding: float, rough_rounding: float, k: int
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`nearest`, but the anchors of each part are compared only with cells of rows within their reach, in whole steps first.

    ``parts`` are :func:`compact_cells` of the anchors. The ids of ``rows`` rise, and a row with an anchor's id isn't its neighbour.
    """
    low, high, step, kind = whole_steps(rows.rough)
    steps, hidden = in_steps(rows.rough, low, high, step, kind)
    # a row with values out of the range is farther away than its steps tell, so it is always compared in full
    usual = ((rows.rough >= low) & (rows.rough <= high)).all(axis=1)
    unusual, usual = np.flatnonzero(~usual), np.flatnonzero(usual)
    most, rounded = np.iinfo(kind).max, (np.maximum(np.abs(low), np.abs(high)).sum(dtype=float) * 2.0 ** -22 + 1e-8) / step
    cells = [usual[c] for c in compact_cells(rows.quick[:, usual], max(CELL_ROWS, 2 * k))]
    lowest, highest = (np.stack([f(rows.quick[:, c], axis=1) for c in cells], axis=1) for f in (np.min, np.max))
    found = []
    for part in parts:
        own = np.ascontiguousarray(anchors.quick[:, part])
        gaps = gaps_to_cells(own, lowest, highest) - np.float32(rounding)
        # a few rows close by show how far away the k nearest can be at most
        sample = np.concatenate([cells[c] for c in np.argsort(gaps.sum(axis=0), kind="stable")[:4]])
        tried = min(2 * k, len(sample))
        likely = sample[np.argpartition(add_gaps(own, rows.quick.take(sample, axis=1), rounding), tried - 1, axis=1)[:, :tried]]
        reach = pair_distances(anchors.rough, rows.rough, np.repeat(part, tried), likely.ravel(), False).reshape(likely.shape)
        reach[anchors.ids[part, None] == rows.ids[likely]] = np.inf
        reach = np.partition(reach, k - 1, axis=1)[:, k - 1] + rough_rounding + 1e-8 if tried >= k else np.full(len(part), np.inf)
        within = np.concatenate([cells[c] for c in np.flatnonzero((gaps <= reach[:, None]).any(axis=0))] or [usual[:0]])
        own_steps, own_hidden = in_steps(anchors.rough[part], low, high, step, kind)
        counts = count_steps(own_steps, steps.take(within, axis=1))
        place = np.searchsorted(rows.ids, anchors.ids[part])
        for i in np.flatnonzero(rows.ids[np.minimum(place, len(rows.ids) - 1)] == anchors.ids[part]):
            counts[i, rows.ids[within] == anchors.ids[part[i]]] = most
        # what an anchor has out of the range adds the same to all of these distances
        room = 2 * (own_hidden + hidden[within].max(initial=0.0) + rounded) + 1
        limit = np.minimum(kth_at_most(counts, k) + room, most).astype(kind)
        a, r = np.divmod(np.flatnonzero(counts <= limit[:, None]), max(1, len(within)))
        found.append((np.concatenate([part[a], np.repeat(part, len(unusual))]), np.concatenate([within[r], np.tile(unusual, len(part))])))
    a, r = (np.concatenate(x) for x in zip(*found))
    other = anchors.ids[a] != rows.ids[r]
    a, r = a[other], r[other]
    dist = pair_distances(anchors.z, rows.z, a, r, False)
    order = np.lexsort((r, dist, a))
    a, r, dist = a[order], r[order], dist[order]
    first = np.arange(len(a)) - np.searchsorted(a, a) < k
    return a[first], r[first], dist[first]


def _stacked(vectors: pd.Series, width: int) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.zeros((0, width))


def _search(k: int, width: int, discrete: bool, share: dict[float, float], places: dict[float, tuple[int, int]]):
    """Compare one block of rows with one block of anchors; see the module doc for what leaves the task."""
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found, sums = [], np.zeros(width)
        if len(rows) and len(anchors):
            rows = rows.sort_values("sample_id")
            ids, classes, z = rows["sample_id"].to_numpy(), rows["label_index"].to_numpy(), _stacked(rows["z"], width)
            own, own_class, own_z = anchors["sample_id"].to_numpy(), anchors["label_index"].to_numpy(), _stacked(anchors["z"], width)
            others = np.array([1.0 - share[c] for c in own_class])
            if discrete:
                values = np.unique(np.concatenate([np.unique(z), np.unique(own_z)]))
                quick, own_quick = packed_bits(z, values), packed_bits(own_z, values)
            else:
                quick, own_quick, rounding = folded(z, own_z)
                rough, own_rough, rough_rounding = rough_copies(z, own_z)
                every, every_own = Points(ids, z, quick, rough), Points(own, own_z, own_quick, own_rough)
                parts = compact_cells(own_quick, CELL_ROWS)

            def settle(label: float, member_ids: np.ndarray, member_z: np.ndarray, a: np.ndarray, r: np.ndarray, dist: np.ndarray) -> None:
                """Add up the differences of an anchor and its nearest rows of a class, or pass them on where the class has more blocks."""
                if places[label][1] > 1:
                    found.append(pd.DataFrame({"anchor_id": own[a], "anchor_class": own_class[a], "cand_class": label,
                                               "cand_id": member_ids[r], "dist": dist, "sums": None}))
                    return
                same = own_class[a] == label
                weight = np.where(same, -1.0, share[label] / np.where(same, 1.0, others[a])) / np.bincount(a, minlength=len(own))[a]
                step = max(1, CELLS_AT_ONCE // max(1, width))
                for at in range(0, len(a), step):
                    sums[:] += weight[at:at + step] @ differences(own_z[a[at:at + step]], member_z[r[at:at + step]], discrete)

            for label in np.unique(classes):
                member = np.flatnonzero(classes == label)
                step = max(1, PAIRS_AT_ONCE // len(member))
                if not discrete and len(member) >= SOME_ROWS:
                    rows_of = every.of(member)
                    own_parts = parts if len(member) >= MANY_ROWS else np.split(np.arange(len(own)), range(step, len(own), step))
                    settle(label, rows_of.ids, rows_of.z, *nearest_by_cells(every_own, own_parts, rows_of, rounding, rough_rounding, k))
                    continue
                member_z, member_ids, member_quick = z[member], ids[member], np.ascontiguousarray(quick[..., member])
                for at in range(0, len(own), step):
                    part = slice(at, at + step)
                    bounds = count_differing(own_quick[..., part], member_quick) if discrete else add_gaps(own_quick[..., part], member_quick, rounding)
                    first, last = (np.searchsorted(member_ids, own[part], side) for side in ("left", "right"))
                    for i in np.flatnonzero(first < last):
                        bounds[i, first[i]:last[i]] = np.iinfo(bounds.dtype).max if discrete else np.inf  # an anchor is not its own neighbour
                    a, r, dist = lowest_counts(bounds, k) if discrete else nearest(own_z[part], member_z, bounds, k, discrete)
                    settle(label, member_ids, member_z, a + at, r, dist)
        found.append(pd.DataFrame({"anchor_id": [-1], "anchor_class": [0.0], "cand_class": [0.0], "cand_id": [-1], "dist": [0.0], "sums": [sums]}))
        return pd.concat(found)
    return run


def _sum_pairs(width: int, discrete: bool):
    """Weighted differences of joined pairs, added up in each task."""
    def run(batches):
        sums = np.zeros(width)
        for batch in batches:
            if len(batch):
                sums += batch["weight"].to_numpy() @ differences(_stacked(batch["a"], width), _stacked(batch["b"], width), discrete)
        yield pd.DataFrame({"sums": [sums]})
    return run


def _added(table: DataFrame, width: int) -> np.ndarray:
    """The vectors in column ``sums`` added up."""
    total = np.zeros(width)
    for r in table.select(F.posexplode("sums").alias("j", "v")).groupBy("j").agg(F.sum("v").alias("v")).collect():
        total[r["j"]] = r["v"]
    return total


def relieff_weights(table: DataFrame, col: str = "features", k: int = 5, discrete: bool = False,
                    id_col: str = "sample_id", class_col: str = "label_index",
                    anchor_modulus: int = 10, anchor_remainder: int = 1, width: int | None = None,
                    block_rows: int | None = None, block_anchors: int = 1 << 14) -> list[float]:
    """ReliefF weight per feature over ``table`` (``id, class, array``); see the module doc.

    Blocks have 32,768 rows, or fewer where the table would otherwise not fill all cores.
    """
    spark = table.sparkSession
    base = table.select(F.col(id_col).cast("long").alias("sample_id"), F.col(class_col).cast("double").alias("label_index"),
                        F.col(col).cast("array<double>").alias("z"))
    if width is None:
        width = int(base.select(F.max(F.size("z"))).first()[0] or 0)
    if not discrete:
        mins, maxs = feature_ranges(base, "z")[None]
        scale = lit_doubles([1.0 / (b - a) if b > a else 0.0 for a, b in zip(mins, maxs)])
        base = base.withColumn("z", F.zip_with("z", scale, lambda v, s: v * s))
    is_anchor = F.pmod("sample_id", F.lit(anchor_modulus)) == anchor_remainder
    counts = base.groupBy("label_index").agg(F.count("*").alias("n"), F.count_if(is_anchor).alias("m")).collect()
    n, m = sum(r.n for r in counts), sum(r.m for r in counts)
    if m == 0:
        return [0.0] * width
    share = {r.label_index: r.n / n for r in counts}
    block_rows = block_rows or min(1 << 15, max(256, math.ceil(n / (2 * spark.sparkContext.defaultParallelism))))
    places, blocks = deal_classes({r.label_index: r.n for r in counts}, block_rows)
    parts = math.ceil(m / block_anchors)

    lookup = spark.createDataFrame([(c, *p) for c, p in places.items()], "label_index double, first int, pieces int")
    if len(places) <= max_broadcast_rows(spark):
        lookup = F.broadcast(lookup)
    rows = persist(base.join(lookup, "label_index"))
    block = (F.col("first") + F.pmod(F.xxhash64("sample_id"), F.col("pieces"))).cast("int")
    part = F.pmod(F.xxhash64("sample_id"), F.lit(parts)).cast("int")
    anchors = rows.where(is_anchor).select("sample_id", "label_index", "z")
    dealt_rows = rows.select("sample_id", "label_index", "z", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    dealt_anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns), part.alias("part"),
                                   F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    # a task for each pair of blocks, however few bytes it has; with spare partitions few pairs share one
    dealt_rows, dealt_anchors = (t.repartition(4 * blocks * parts, "block", "part") for t in (dealt_rows, dealt_anchors))
    found = persist(dealt_rows.groupBy("block", "part").cogroup(dealt_anchors.groupBy("block", "part"))
                    .applyInPandas(_search(k, width, discrete, share, places), FOUND))
    try:
        # this first pass stores what was found, so that the second one doesn't search again
        total = _added(found.where("sums IS NOT NULL"), width)
        if any(pieces > 1 for _, pieces in places.values()):
            group = Window.partitionBy("anchor_id", "cand_class")
            best = (found.where("sums IS NULL").withColumn("place", F.row_number().over(group.orderBy("dist", "cand_id")))
                         .where(F.col("place") <= k).withColumn("found", F.count("*").over(group)))
            shares = spark.createDataFrame(list(share.items()), "label double, share double")
            if len(share) <= max_broadcast_rows(spark):
                shares = F.broadcast(shares)
            weight = F.when(F.col("cand_class") == F.col("anchor_class"), -1.0).otherwise(F.col("cand_share") / (1.0 - F.col("own_share"))) / F.col("found")
            pairs = (best.join(shares.select(F.col("label").alias("cand_class"), F.col("share").alias("cand_share")), "cand_class")
                         .join(shares.select(F.col("label").alias("anchor_class"), F.col("share").alias("own_share")), "anchor_class")
                         .select("anchor_id", "cand_id", weight.alias("weight"))
                         .join(rows.select(F.col("sample_id").alias("cand_id"), F.col("z").alias("b")), "cand_id")
                         .join(anchors.select(F.col("sample_id").alias("anchor_id"), F.col("z").alias("a")), "anchor_id"))
            total += _added(pairs.select("a", "b", "weight").mapInPandas(_sum_pairs(width, discrete), "sums array<double>"), width)
        return (total / m).tolist()
    finally:
        found.unpersist()
        rows.unpersist()


def relieff_ranking(weights: list[float]) -> list[tuple[int, int, float]]:
    """``(rank, feature, weight)`` by falling weight rounded to 9 decimals, ties to the lower index."""
    order = sorted(range(len(weights)), key=lambda j: (-round(weights[j], 9), j))
    return [(r + 1, j, float(weights[j])) for r, j in enumerate(order)]
