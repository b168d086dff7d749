"""Near copies by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits, each the majority over all word shingles of a text.
Fingerprints at most ``max_bits`` apart are linked, and a component is all that
links reach. Candidates come from the generalised pigeonhole principle: the
bits are dealt to parts, bits that move together to the same part, and each part
gets a threshold of its own. If the thresholds sum to ``max_bits - parts + 1``,
two linked fingerprints are within the threshold of at least one part. The
thresholds are those for which the fewest candidates are expected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.common import row_key
from tabwise.llm.components import connected
from tabwise.session import work_dir
from tabwise.sources.tables import read_table

BITS = 64

#: Hashes unpacked to bits at once; bounds the memory for a very long text.
SHINGLES_AT_ONCE = 1 << 15

#: A part's value shared by more fingerprints than this is not joined in pairs;
#: its fingerprints are linked through common neighbours instead.
CROWDED = 50


def simhash(text: bytes, width: int) -> int:
    """The fingerprint of a text in UTF-8 as a signed 64-bit number; 0 without words.

    bytes.lower() and bytes.split() know ASCII letters and white space only. A
    text with fewer than ``width`` words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    last = min(width, len(words)) - 1
    ends, begins = ends[last:].tolist(), begins[:len(words) - last].tolist()
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), SHINGLES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42)
                  for a, b in zip(begins[i:i + SHINGLES_AT_ONCE], ends[i:i + SHINGLES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends)).view(">i8")[0])


def fingerprint(text: Column, width: int) -> Column:
    """The SimHash of a text column as a long; NULL counts as empty."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, width) for t in texts], dtype="int64")

    return hashed(F.coalesce(text, F.lit("")).cast("binary"))


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each two bits how many have both."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch["print"].to_numpy(">i8").view(np.uint8).reshape(-1, 8)
            for i in range(0, len(values), SHINGLES_AT_ONCE):
                bits = np.unpackbits(values[i:i + SHINGLES_AT_ONCE], axis=1).astype(np.float32)
                both += bits.T @ bits
                n += len(bits)
        yield pd.DataFrame({"cell": range(-1, BITS * BITS), "n": [float(n), *both.ravel()]})

    sums = prints.select("print").mapInPandas(counted, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    found = {r["cell"]: r["n"] for r in sums.collect()}
    return int(found.get(-1, 0)), np.array([found.get(i, 0.0) for i in range(BITS * BITS)]).reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """All bits in ``parts`` groups of about the same size; the most correlated go together."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = -(-len(left) // (parts - k))
        group = [max(left, key=lambda b: (related[b, list(left)].sum(), -b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def _mask(bits: list[int]) -> int:
    """The bits, counted from the highest, set in a signed 64-bit number."""
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int], threshold: int) -> list[int]:
    """Numbers that change up to ``threshold`` of the bits when XORed."""
    return [_mask(list(c)) for t in range(threshold + 1) for c in combinations(bits, t)]


def best_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds from -1 (part unused) that sum to ``total`` at the least cost.

    ``costs[i][t]`` is the cost of threshold t in part i. Dynamic programming over
    the parts, with the sum so far as state.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for done, (cost, chosen) in best.items():
            for t, more in enumerate([0.0, *part], start=-1):
                option = (cost + more, [*chosen, t])
                following[done + t] = min(following.get(done + t, option), option)
        best = following
    return best[total][1]


def plan(prints: DataFrame, max_bits: int) -> list[tuple[list[int], int]]:
    """The parts to probe, each with its bits and threshold.

    ``prints`` has distinct fingerprints in ``print``. How many pairs agree in a
    part is counted over all of them; how many more are a few bits apart is
    estimated from how often each bit differs.
    """
    n, both = _bit_counts(prints)
    layouts = [correlated_parts(n, both, parts) for parts in range(max(1, max_bits), max_bits + 2)]
    names = [(i, k) for i, layout in enumerate(layouts) for k in range(len(layout))]
    values = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(k).alias("k"),
                                F.col("print").bitwiseAND(F.lit(_mask(layouts[i][k]))).alias("value")) for i, k in names])
    equal = (prints.select(F.explode(values).alias("v")).groupBy("v").count()
                   .groupBy("v.i", "v.k").agg(F.sum(F.col("count").cast("double") * F.col("count")).alias("pairs")))
    pairs = {(r["i"], r["k"]): r["pairs"] for r in equal.collect()}
    share = np.diag(both) / max(n, 1)
    odds = 2 * share * (1 - share) / np.maximum(1 - 2 * share * (1 - share), 1e-9)
    options = []
    for i, layout in enumerate(layouts):
        costs = []
        for k, bits in enumerate(layout):
            near = [pairs.get((i, k), 0.0) * sum(float(np.prod(odds[list(c)])) for c in combinations(bits, t))
                    for t in range(max_bits + 1)]
            probes = [n * len(_flips(bits, t)) for t in range(max_bits + 1)]
            costs.append([sum(near[:t + 1]) + probes[t] for t in range(max_bits + 1)])
        thresholds = best_thresholds(costs, max_bits - len(layout) + 1)
        cost = sum(c[t] for c, t in zip(costs, thresholds) if t >= 0)
        options.append((cost, [(bits, t) for bits, t in zip(layout, thresholds) if t >= 0]))
    return min(options)[1]


def _value(part: int, bits: list[int]) -> Column:
    return F.struct(F.lit(part).alias("part"), F.col("print").bitwiseAND(F.lit(_mask(bits))).alias("value"))


def _probes(part: int, bits: list[int], threshold: int) -> Column:
    """All values of a part that are up to ``threshold`` bits from a fingerprint's own."""
    flips = F.array(*[F.lit(x).cast("long") for x in _flips(bits, threshold)])
    return F.transform(flips, lambda flip: F.struct(
        F.lit(part).alias("part"), F.col("print").bitwiseAND(F.lit(_mask(bits))).bitwiseXOR(flip).alias("value")))


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all that are ``max_bits`` apart or less.

    Candidates are probed part by part and verified by their distance. Where
    more than CROWDED fingerprints share a part's value, pairs would grow with
    the square of their number. Those fingerprints and all that probe the value
    are linked through the points halfway instead: two fingerprints are within
    ``max_bits`` if, and only if, some point is within half of it (rounded up)
    from one and within the rest from the other.
    """
    parts = plan(prints, max_bits)
    held = F.array(*[_value(k, bits) for k, (bits, _) in enumerate(parts)])
    probes = F.concat(*[_probes(k, bits, t) for k, (bits, t) in enumerate(parts)])
    index = prints.select("print", F.explode(held).alias("v"))
    probing = prints.select("print", F.explode(probes).alias("v"))
    sizes = index.groupBy("v").agg(F.count("*").alias("n"))
    crowded = sizes.where(F.col("n") > CROWDED).select("v")
    sparse = index.join(crowded, "v", "left_anti")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = (probing.withColumnRenamed("print", "a").join(sparse.withColumnRenamed("print", "b"), "v")
                    .where((F.col("a") != F.col("b")) & (apart <= max_bits)).select("a", "b"))
    return pairs.unionAll(_through_neighbours(probing.join(crowded, "v", "left_semi").select("print").distinct(), max_bits))


def _through_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all of ``prints`` within ``max_bits``, at a cost in proportion to their number.

    Each fingerprint names the points around it; all that name a point are
    linked to the smallest of them. For an even ``max_bits``, two that name the
    same point are ``max_bits`` apart at most. For an odd one, the points lie
    within the larger half of one and the smaller half of the other.
    """
    small, large = max_bits // 2, max_bits - max_bits // 2

    def points(reach: int) -> DataFrame:
        flips = F.array(*[F.lit(x).cast("long") for x in _flips(list(range(BITS)), reach)])
        return prints.select("print", F.explode(F.transform(flips, lambda x: F.col("print").bitwiseXOR(x))).alias("point"))

    near = points(small)
    if small == large:
        first = near.groupBy("point").agg(F.min("print").alias("a"), F.count("*").alias("n")).where("n > 1")
        return near.join(first, "point").select("a", F.col("print").alias("b")).where("a != b").distinct()
    # One within the smaller half stands for all of them: those are within 2 * small of each other.
    first = near.groupBy("point").agg(F.min("print").alias("a"))
    return points(large).join(first, "point").select("a", F.col("print").alias("b")).where("a != b").distinct()


def near_duplicates(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row per row of ``rows``: identifier, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest identifier that links reach, a row's own
    included; NULL identifiers don't count, and a component with no other has
    NULL. Texts without words, NULL among them, have the fingerprint 0 and are
    linked like any other. Repeated rows share a component. Other columns are
    ignored; an empty table gives an empty result.
    """
    work_dir(rows.sparkSession)
    marked = rows.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), width).alias("print")).checkpoint()
    prints = marked.groupBy("print").agg(F.min("id").alias("least")).checkpoint()
    reached = connected(links(prints.select("print"), max_bits))
    names = (prints.join(reached, prints["print"] == reached["node"], "left")
                   .select("print", "least", F.coalesce("root", "print").alias("root")))
    roots = names.groupBy("root").agg(F.min("least").alias("component_id"))
    named = names.select("print", "root").join(roots, "root").select("print", "component_id")
    return marked.join(named, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """One row of each component, the one with the smallest identifier, with all its columns.

    A NULL identifier comes last; see ``near_duplicates`` for the rest.
    """
    named = rows.select(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                                 row_key(id_col, text_col).alias("key")).alias("_who"),
                        F.col(text_col).alias("_text"), F.struct("*").alias("_row"))
    found = near_duplicates(named.select("_who", "_text"), "_who", "_text", width, max_bits)
    gone = found.where(F.col("_who") != F.col("component_id")).select("_who").distinct()
    left = named.select("_who", "_row").join(gone, "_who", "left_anti")
    return left.dropDuplicates(["_who"]).select("_row.*")


def document_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of near copies in ``documents``."""
    found = near_duplicates(read_table(spark, table_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
