"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints are 64 bits. By the generalised pigeonhole principle, when the bits fall into m
parts with thresholds that add up to ``distance - m + 1``, two fingerprints within ``distance``
are within the threshold in at least one part. A threshold of -1 leaves a part out. Correlated
bits go to the same part, so that the others are selective, and a dynamic program chooses the
thresholds with the fewest probes and candidates, estimated from all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featsieve.llm.components import connected_components
from featsieve.llm.rows import id_and_text, map_slices, read_table

BITS = 64
SEED = 42
HASHED_AT_ONCE = 1 << 17


def shingle_hash(shingle: bytes) -> int:
    return xxhash.xxh64_intdigest(shingle, SEED)


def fingerprint(text: str, words: int) -> int:
    """Signed 64-bit SimHash: a bit is set if over half of the shingles' hashes have it.

    Words are separated by ASCII white space and compared without the case of A to Z. A text of
    fewer words is one shingle; a text without words has the fingerprint 0.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else iter([b" ".join(found)])
    hashes = map(shingle_hash, shingles)
    ones, total = np.zeros(BITS, np.int64), 0
    while len(part := np.fromiter(islice(hashes, HASHED_AT_ONCE), np.uint64)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * ones > total).view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fp (long) of every document."""

    def start():
        return lambda ids, texts: {"doc_id": ids, "fp": [fingerprint(t, words) for t in texts]}

    return map_slices(id_and_text(docs, id_col, text_col), "doc_id long, fp long", start)


def bit_statistics(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for every two bits in how many both are set."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        i, j = np.indices((BITS, BITS)).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "n": both.ravel().astype(np.int64)})

    counts = np.zeros((BITS, BITS))
    for i, j, n in nodes.select("fp").mapInArrow(products, "i int, j int, n long").groupBy("i", "j").agg(F.sum("n")).collect():
        counts[i, j] = n
    return nodes.count(), counts


def group_bits(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of equal width, correlated bits together."""
    p = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    related = np.abs((both / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    free, out = set(range(BITS)), []
    for k in range(parts):
        width = BITS * (k + 1) // parts - BITS * k // parts
        own = [max(sorted(free), key=lambda b: related[b, sorted(free)].sum())]
        free.discard(own[0])
        while len(own) < width:
            own.append(max(sorted(free), key=lambda b: related[b, own].sum()))
            free.discard(own[-1])
        out.append(sorted(own))
    return out


def signed(bits: list[int] | tuple[int, ...]) -> int:
    """A mask of these bits as a signed 64-bit number."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


@dataclass(frozen=True)
class Part:
    bits: tuple[int, ...]
    threshold: int

    def flips(self) -> list[int]:
        """All changes of up to ``threshold`` bits of the part."""
        return [signed(c) for r in range(self.threshold + 1) for c in combinations(self.bits, r)]


def allocate(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """Thresholds from -1 up that add up to ``budget`` at the least total cost;
    ``costs[i][t + 1]`` is that of part i with threshold t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, more in enumerate(own, -1):
                if used + t not in grown or cost + more < grown[used + t][0]:
                    grown[used + t] = (cost + more, [*chosen, t])
        best = grown
    return best[budget]


def plan_parts(nodes: DataFrame, distance: int, part_counts: tuple[int, ...] = (2, 3)) -> list[Part]:
    """Parts and thresholds for this corpus, from counts over all fingerprints.

    Candidates of a part at threshold 0 are counted; for more, the count is scaled by how often
    the part's bits differ between two fingerprints.
    """
    total, both = bit_statistics(nodes)
    grouped = {m: group_bits(total, both, m) for m in part_counts}
    keys = [(m, i, signed(bits)) for m in part_counts for i, bits in enumerate(grouped[m])]
    value = F.explode(F.array(*(F.struct(F.lit(m).alias("m"), F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(mask)).alias("value")) for m, i, mask in keys)))
    sizes = nodes.select(value.alias("k")).groupBy("k").agg(F.count("*").cast("double").alias("n"))
    pairs = {(m, i): n for m, i, n in sizes.groupBy("k.m", "k.i").agg(F.sum(F.expr("n * (n - 1) / 2"))).collect()}
    set_share = np.diag(both) / max(total, 1)
    differs = np.clip(2 * set_share * (1 - set_share), 1e-9, 0.999)
    choices = []
    for m in part_counts:
        costs = []
        for i, bits in enumerate(grouped[m]):
            odds = (differs / (1 - differs))[list(bits)]
            sums, probes, ways, own = np.array([1.0]), 0.0, 1.0, [0.0]
            for t in range(distance + 1):
                probes += ways
                ways = ways * (len(bits) - t) / (t + 1)
                sums = np.append(sums, sums[-1] * odds.sum() / (t + 1))
                own.append(total * probes + pairs.get((m, i), 0.0) * sums[: t + 1].sum())
            costs.append(own)
        cost, thresholds = allocate(costs, distance - m + 1)
        choices.append((cost, [Part(tuple(b), t) for b, t in zip(grouped[m], thresholds) if t >= 0]))
    return min(choices, key=lambda c: c[0])[1]


def near_links(nodes: DataFrame, distance: int, crowded: int = 1000) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fp``) that differ in at most
    ``distance`` bits; together they connect all that such pairs connect.

    Fingerprints that agree in a part meet in one bucket and are compared there. A bucket of
    more than ``crowded`` would cost too many comparisons. Its fingerprints are linked another
    way: each is masked in every choice of ``distance`` bits, and equal results are within the
    distance. At most ``2 ** distance`` distinct fingerprints share a masked value.
    """
    parts = plan_parts(nodes, distance)

    def keyed(flips: bool) -> DataFrame:
        entries = [F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(signed(p.bits))).alias("value"), F.array(*map(F.lit, p.flips() if flips else [0])).alias("flips")) for i, p in enumerate(parts)]
        return nodes.select("fp", F.explode(F.array(*entries)).alias("k"))

    index = keyed(False).select("fp", "k.part", "k.value")
    full = index.groupBy("part", "value").count().where(F.col("count") > crowded).select("part", "value").checkpoint()
    hot = index.join(full, ["part", "value"], "left_semi").select("fp").distinct()
    probes = keyed(True).select(F.col("fp").alias("other"), "k.part", "k.value", F.explode("k.flips").alias("flip")).select("other", "part", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    open_buckets = index.join(full, ["part", "value"], "left_anti")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= distance
    compared = open_buckets.join(probes, ["part", "value"]).where((F.col("fp") != F.col("other")) & near)
    links = compared.select(F.least("fp", "other").alias("a"), F.greatest("fp", "other").alias("b"))
    if full.isEmpty():
        return links.distinct()
    masks = [signed(c) for c in combinations(range(BITS), distance)]
    masked = hot.select("fp", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select("fp", "mask", F.col("fp").bitwiseAND(F.bitwise_not("mask")).alias("value"))
    shared = masked.groupBy("mask", "value").agg(F.collect_list("fp").alias("all"), F.min("fp").alias("a")).where(F.size("all") > 1)
    return links.unionByName(shared.select("a", F.explode("all").alias("b")).where("a <> b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, fp and component_id of every document.

    component_id is the smallest id among all documents that can be reached over fingerprints
    within ``distance`` bits, the document itself included. Null texts count as empty; texts
    without words have the fingerprint 0. Where no document of a component has an id, it is null.
    """
    prints = fingerprints(docs, words, id_col, text_col).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(near_links(nodes, distance))
    rooted = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint of 3-word shingles and its near-duplicate group."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
