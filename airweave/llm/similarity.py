"""Near-duplicate documents by an exact Jaccard join of their word shingles.

Two texts link when their sets of shingles have a Jaccard similarity of
``percent`` or more. The join is size-aware:

* Similar sets share many shingles, so they also share some of the few rarest.
  Shingles are ordered by how common they are, which keeps passages that many
  texts share out of the lists. Any order gives the same links.
* Small (light) sets meet in lists keyed by *pairs* of their rarest shingles,
  large (heavy) ones in inverted lists of single rare shingles. The boundary is
  the size at which the estimated entries and comparisons are fewest. Sets near
  the boundary enter both.
* Sets of one component need no further comparison. So each list has a
  hub, a member of its largest component and another one in each turn, and a set is
  compared with the hub that its sketch is nearest to, while that still finds many
  links. The sets still in lists with several components then meet in the inverted
  lists of single shingles. A large group of near copies costs a few comparisons for
  each copy, and no link that joins two components is missed.
* A parity sketch of each set bounds from below in how many shingles two sets
  differ. It rules out most dissimilar pairs without their texts.

Texts with equal sets are one node from the start. A text with fewer words than a
shingle is one shingle; one without words has an empty set and links with
nothing. A component is named by its smallest ``doc_id``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.llm.components import connected_components
from airweave.llm.shingles import shingle_set
from airweave.llm.tables import TEXTS_AT_ONCE, read_table, row_key, written

# Shingles whose counts are shared with all tasks, the most common first.
COUNTED_SHINGLES = 200_000

# Sets that a task keeps while it compares pairs.
REMEMBERED_SETS = 10_000

# 64-bit words of a parity sketch.
SKETCH_WORDS = 8

# Words of the second sketch of a set that is too large for the first to tell it from others.
WIDE_WORDS = 128

# Shingles counted at once within a task.
_COUNT_AT_ONCE = 4_000_000

# In how many bits two sketches differ.
_DIFFER = " + ".join(f"bit_count(sketch[{i}] ^ sketch2[{i}])" for i in range(SKETCH_WORDS))

# The lists draw their hubs in so many ways: more bring a set more hubs to choose from.
HUB_DRAWS = 8

# The bitmap by which rows are picked has so many rows of 64 bits at most; a power of two.
KEY_BUCKETS = 1 << 20

# A shingle that two sets share is looked for among so many before it.
_LOOK_BACK = 4

_BOUNDARIES = [1, 8, 16, 24, 32, 48, 64, 96, 128, 192, 256, 512, 1024]


def common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles of ``docs(text)``, sorted, and how often they occur, about.

    Tasks count all their shingles and report those seen twice or more.
    """

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.empty(_COUNT_AT_ONCE, np.int64)
        size = 0
        for batch in batches:
            for text in batch["text"]:
                found = shingle_set(text, words).view(np.int64)
                while len(found):
                    part, found = np.split(found, [_COUNT_AT_ONCE - size])
                    held[size : size + len(part)] = part
                    size += len(part)
                    if size == _COUNT_AT_ONCE:
                        yield _repeated(held)
                        size = 0
        yield _repeated(held[:size])

    counts = docs.select("text").mapInPandas(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = written(counts.orderBy(F.desc("n"), "shingle").limit(COUNTED_SHINGLES), "similar-common", TEXTS_AT_ONCE)
    top = top.toPandas().sort_values("shingle")
    return top["shingle"].to_numpy(np.int64), top["n"].to_numpy(np.int64)


def _repeated(shingles: np.ndarray) -> pd.DataFrame:
    """Those of ``shingles`` that stand there twice or more, and how often. Sorts them in place."""
    shingles.sort()
    same = shingles[1:] == shingles[:-1]
    edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
    return pd.DataFrame({"shingle": shingles[edges[::2]], "n": edges[1::2] - edges[::2] + 1})


def parity_sketch(shingles: np.ndarray, size: int = SKETCH_WORDS) -> np.ndarray:
    """Whether an odd number of ``shingles`` falls to each bit.

    A shingle that two sets share changes both sketches alike, so the sketches
    differ in no more bits than the sets do in shingles.
    """
    bits = 64 * size
    counts = np.bincount((shingles.view(np.uint64) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).view(np.int64)


def shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, key, node, n, rarest, sketch, wide`` of every row of ``docs(doc_id, key, text)``.

    ``node`` identifies the set and ``rarest`` are the shingles by which similar sets meet.
    ``wide`` is a longer sketch of a large set, else null.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, words))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, counts = common.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text, words).view(np.int64)
                n = len(found)
                if not n:
                    rows.append((None, 0, [], None, None))
                    continue
                at = np.minimum(np.searchsorted(shingles, found), max(len(shingles) - 1, 0))
                known = shingles[at] == found if len(shingles) else np.zeros(n, bool)
                often = np.where(known, counts[at], 1) if len(shingles) else np.ones(n, np.int64)
                rarest = np.lexsort((found, often))[: n - -(-percent * n // 100) + 2]
                node = int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)
                wide = parity_sketch(found, WIDE_WORDS) if n > 64 * SKETCH_WORDS else None
                rows.append((node, n, found[rarest], parity_sketch(found), wide))
            names = ["node", "n", "rarest", "sketch", "wide"]
            described = pd.DataFrame(rows, columns=names).astype({"node": "Int64"})
            yield pd.concat([batch[["doc_id", "key"]].reset_index(drop=True), described], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, key long, node long, n long, rarest array<long>, sketch array<long>, wide array<long>"
    return docs.select("doc_id", "key", "text").mapInPandas(describe, schema)


def size_band(percent: int) -> str:
    """SQL for the band of size ``n``, 0 to 63: similar sets are in the same band or in neighbouring ones."""
    # A little wider than the ratio, so that rounding never parts two similar sets.
    width = 0.001 - 1.001 * math.log(percent / 100)
    return f"CAST(floor(ln(n) / {width!r}D) % 64 AS INT)"


# Whether a set of ``band``, a single bit, may have a similar one among the ``often`` members of a list with ``bands``.
_HAS_NEAR_SIZE = """often > bit_count(bands) OR (bands & (shiftleft(band, 1) | shiftrightunsigned(band, 63)
    | shiftrightunsigned(band, 1) | shiftleft(band, 63))) != 0"""


def shared_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``node, n, rarest, scan_cost``: each distinct set with those of its rarest shingles by which it may meet a similar one.

    Another set of about the same size has such a shingle among its rarest, too. Most
    shingles that unrelated texts share by chance go here, as their sizes differ.
    ``rarest`` holds each one's place in the set and the shingle, in order;
    ``scan_cost`` is the length of these shingles' lists.
    """
    nodes = sets.where("n > 1").dropDuplicates(["node"])
    band = f"shiftleft(1L, {size_band(percent)}) AS band"
    entries = nodes.selectExpr("node", "n", band, "posexplode(rarest) AS (place, shingle)")
    # Windows shuffle the entries once; counts by shingle, joined to them, would be as many rows again.
    counted = entries.selectExpr(
        "*", "count(*) OVER (PARTITION BY shingle) AS often", "bit_or(band) OVER (PARTITION BY shingle) AS bands"
    )
    return counted.where(f"often > 1 AND ({_HAS_NEAR_SIZE})").groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("place", "shingle"))).alias("rarest"), F.sum("often").alias("scan_cost")
    )


def light_boundary(nodes: DataFrame, percent: int) -> int:
    """The largest size of a light set, chosen by the estimated cost of the lists."""
    subsets = "size(rarest) * (size(rarest) - 1) / 2"
    costs = [
        F.expr(f"sum(CASE WHEN n <= {x} THEN {subsets} ELSE 0 END + CASE WHEN 100 * n >= {percent * x} THEN scan_cost ELSE 0 END)")
        for x in _BOUNDARIES
    ]
    found = nodes.agg(*[cost.alias(str(x)) for x, cost in zip(_BOUNDARIES, costs, strict=True)]).first()
    return min(_BOUNDARIES, key=lambda x: found[str(x)] or 0)


def list_entries(nodes: DataFrame, light: int, percent: int) -> DataFrame:
    """``list, node, n``: every list that a set of ``nodes`` enters."""
    pairs = """flatten(transform(rarest, (a, i) -> transform(slice(rarest, i + 2, size(rarest)),
        b -> xxhash64(a.shingle, b.shingle))))"""
    # A set of one shingle has no pair. It can only equal another such set, which is the same node.
    small = nodes.where(f"n <= {light}").selectExpr(f"explode({pairs}) AS list", "node", "n")
    large = nodes.where(f"100 * n >= {percent * light}").selectExpr("explode(rarest.shingle) AS list", "node", "n")
    return small.unionByName(large)


def shared_lists(nodes: DataFrame, light: int, percent: int) -> DataFrame:
    """``list, node, n``: members of the lists of two or more sets; of lists with equal members one stays."""
    whole = "OVER (PARTITION BY list)"
    # Nodes are hashes, so their parity tells lists with different members apart. Both uses need the same
    # columns of the entries and the same filter, which the join asks for, so Spark shuffles them once.
    entries = list_entries(nodes, light, percent).where("list IS NOT NULL").selectExpr(
        "*", f"min(node) {whole} AS low", f"max(node) {whole} AS high", f"bit_xor(node) {whole} AS mix", f"min(n) {whole} AS least"
    ).where("low != high")
    chosen = entries.groupBy("low", "high", "mix", "least").agg(F.min("list").alias("list"))
    return entries.join(chosen.select("list"), "list", "left_semi").select("list", "node", "n")


def likely(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key``, a hash, is in ``wanted``, and a few others.

    All tasks get a bitmap of the wanted keys, of bounded size. It stops nearly all
    other rows where they are read, so a join with ``wanted`` shuffles few.
    """
    bucket, bit = f"{key} & {KEY_BUCKETS - 1}", f"shiftleft(1L, CAST(shiftrightunsigned({key}, 58) AS INT))"
    bits = wanted.selectExpr(f"{bucket} AS _bucket", f"{bit} AS _bit").groupBy("_bucket").agg(F.bit_or("_bit").alias("_bits"))
    return rows.join(F.broadcast(bits), F.expr(f"{bucket} = _bucket AND _bits & {bit} != 0"), "left_semi")


def possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs(a, b)`` but for those whose sets the wide ones of ``sketches(node, n, wide)`` tell apart."""
    ends = pairs.selectExpr("explode(array(a, b)) AS node")
    large = likely(sketches.where("wide IS NOT NULL"), ends, "node")
    for end in ("a", "b"):
        pairs = pairs.join(large.selectExpr(f"node AS {end}", f"n AS n_{end}", f"wide AS wide_{end}"), end, "left")
    differ = "aggregate(zip_with(wide_a, wide_b, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x)"
    near = f"{100 + percent} * {differ} <= {100 - percent} * (n_a + n_b)"
    return pairs.where(f"wide_a IS NULL OR wide_b IS NULL OR {near}").select("a", "b")


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node, text`` of every row of ``wanted(node, key)``, from ``docs(key, text)``."""
    return likely(docs, wanted, "key").join(wanted, "key").dropDuplicates(["key"]).select("node", "text")


def similar(pairs: DataFrame, docs: DataFrame, chosen: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``pairs(a, b)`` whose sets are similar, by the texts in ``docs(key, text)``.

    ``chosen(node, key, n, wide)`` names a text for each set.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A text is in many pairs of one task.
        known = lru_cache(REMEMBERED_SETS)(lambda text: shingle_set(text, words))
        for batch in batches:
            keep = []
            for text_a, text_b in zip(batch["text_a"], batch["text_b"], strict=True):
                small, large = sorted((known(text_a), known(text_b)), key=len)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                both = np.count_nonzero(large[at] == small)
                keep.append(100 * both >= percent * (len(small) + len(large) - both))
            yield batch.loc[keep, ["a", "b"]]

    # Few pairs may be left, so only their texts are sent.
    pairs = written(possible(written(pairs, "similar-near"), chosen, percent), "similar-pairs")
    used = pairs.selectExpr("a AS node").unionByName(pairs.selectExpr("b AS node")).distinct()
    wanted = written(chosen.select("node", "key").join(used, "node", "left_semi"), "similar-wanted")
    texts = written(texts_of(docs, wanted), "similar-texts")
    with_b = pairs.join(texts.selectExpr("node AS b", "text AS text_b"), "b")
    with_both = with_b.join(texts.selectExpr("node AS a", "text AS text_a"), "a")
    compared = with_both.select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long")
    return written(compared, "similar-links", TEXTS_AT_ONCE)


def with_hubs(lists: DataFrame, turn: int) -> DataFrame:
    """The rows of ``lists(list, node, n, root)`` whose list has several components, with ``others`` and ``hub``.

    ``others`` counts the members of other components, ``hub`` is a member of the
    largest one, drawn anew each ``turn``, in one of ``HUB_DRAWS`` ways.
    """
    draw = f"xxhash64(node, {turn}, list % {HUB_DRAWS})"
    # The widest window comes first, so that the others find their rows together already.
    sized = lists.selectExpr("*", "count(*) OVER (PARTITION BY list) AS members").selectExpr(
        "*", "count(*) OVER (PARTITION BY list, root) AS size"
    )
    hubs = sized.where("size < members").selectExpr(
        "list", "node", "n", "root", "members - size AS others",
        f"max(struct(size, root, {draw} AS draw, node, n)) OVER (PARTITION BY list) AS hub",
    )
    return hubs.withColumn("hub", F.expr("struct(hub.node, hub.root, hub.n)"))


def near_sketches(percent: int) -> str:
    """SQL for whether sets of sizes ``n, n2`` may be similar by their sizes and their sketches."""
    return f"""100 * least(n, n2) >= {percent} * greatest(n, n2)
        AND {100 + percent} * ({_DIFFER}) <= {100 - percent} * (n + n2)"""


def nearest_hubs(lists: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``a, b``: for each set ``b`` the hub ``a`` of another component in its ``lists`` that its sketch is nearest to."""
    met = lists.where(f"root != hub.root AND 100 * least(n, hub.n) >= {percent} * greatest(n, hub.n)")
    met = met.selectExpr("node", "n", "hub.node AS node2", "hub.n AS n2").distinct().join(sketches, "node")
    met = met.join(sketches.selectExpr("node AS node2", "sketch AS sketch2"), "node2").where(near_sketches(percent))
    return met.groupBy("node").agg(F.expr(f"min(struct({_DIFFER} AS differ, node2)).node2 AS a")).selectExpr("a", "node AS b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, key, n_shingles, component_id`` of every row of ``docs(doc_id, text)``; ``key`` is its ``row_key``."""
    docs = docs.select("doc_id", row_key("doc_id", "text").alias("key"), "text")
    sets = written(shingle_sets(docs, words, percent), "similar-sets", TEXTS_AT_ONCE)
    nodes = written(shared_shingles(sets, percent), "similar-shared")
    light = light_boundary(nodes, percent)
    lists = written(shared_lists(nodes, light, percent), "similar-lists")
    # One text for every set that is in a list.
    chosen = sets.join(lists.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min("key").alias("key"), *(F.first(name).alias(name) for name in ("n", "sketch", "wide"))
    )
    chosen = written(chosen, "similar-chosen")
    docs, sketches = docs.select("key", "text"), chosen.select("node", "sketch")

    lists = lists.withColumn("root", F.col("node"))
    roots = lists.select("node", "root").where("false")
    most = 0
    for turn in count():
        mixed = written(with_hubs(lists, turn), "similar-hubs")
        # Each pair across components is counted at both its ends.
        if (mixed.agg(F.sum("others")).first()[0] or 0) <= 2 * lists.count():
            break
        links = similar(nearest_hubs(mixed, sketches, percent), docs, chosen, words, percent)
        found = links.count()
        roots = joined_components(roots, links)
        lists = written(mixed.transform(placed(roots)), "similar-lists")
        most = max(most, found)
        if 4 * found <= most:
            break

    mixed = lists.groupBy("list").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    unsettled = lists.join(mixed, "list", "left_semi").select("node", "root").distinct()
    unsettled = written(nodes.join(unsettled, "node").join(sketches, "node"), "similar-unsettled")
    pairs = written(pairs_across(unsettled, percent), "similar-across")
    # Most pairs lie between the same few components, and the nearest sets join them.
    for choose in (nearest_pairs, lambda left: left):
        roots = joined_components(roots, similar(choose(pairs).select("a", "b"), docs, chosen, words, percent))
        pairs = pairs_left(pairs, roots)
    named = sets.join(roots, "node", "left").selectExpr("doc_id", "key", "n", "coalesce(root, node) AS root")
    smallest = named.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "root", "left").selectExpr(
        "doc_id", "key", "n AS n_shingles", "CASE WHEN n > 0 THEN smallest ELSE doc_id END AS component_id"
    )


def joined_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``node, root`` after ``links(a, b)`` join the components of ``roots(node, root)``."""
    if links.isEmpty():
        return roots
    known = roots.selectExpr("node AS a", "root AS b")
    return written(connected_components(known.unionByName(links)), "similar-roots")


def placed(roots: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Gives each row of a table of lists the current root of its node."""
    return lambda lists: lists.drop("root").join(roots, "node", "left").selectExpr(
        "list", "node", "n", "coalesce(root, node) AS root"
    )


def pairs_across(nodes: DataFrame, percent: int) -> DataFrame:
    """``a, b, root, root2, differ``: sets of ``nodes`` in different components that may be similar by their sizes, places and sketches.

    The first shingle that two similar sets share stands early in both, and earlier
    still in the smaller one. A pair is taken from the list of this shingle, and from
    a later one only if the few shingles before it are not shared.
    """
    early = f"entry.place <= n - ceil({2 * percent} * n / {100 + percent}) AS early"
    entries = nodes.selectExpr("node", "n", "root", "explode(rarest) AS entry").selectExpr("*", "entry.shingle AS list", early)
    # Only lists of several components matter. They are found before the rows carry more than numbers.
    mixed = entries.groupBy("list").agg(F.expr("min(root) != max(root) AND bool_or(early) AS mixed")).where("mixed")
    left = entries.join(mixed, "list", "left_semi").groupBy("node").agg(F.sort_array(F.collect_list("entry")).alias("rarest"))
    members = nodes.drop("rarest").join(left, "node").selectExpr("*", "posexplode(rarest) AS (i, entry)").selectExpr(
        "entry.shingle AS list", "node", "n", "root", "sketch", f"slice(rarest.shingle, greatest(i + 1 - {_LOOK_BACK}, 1), least(i, {_LOOK_BACK})) AS earlier", early
    )
    other = members.selectExpr("list", *[f"{c} AS {c}2" for c in members.columns if c != "list"])
    near = f"""{near_sketches(percent)} AND (early OR n > n2) AND (early2 OR n < n2)
        AND NOT arrays_overlap(earlier, earlier2)"""
    found = members.join(other, "list").where(f"root < root2 AND {near}")
    return found.selectExpr("node AS a", "node2 AS b", "root", "root2", f"{_DIFFER} AS differ").distinct()


def nearest_pairs(pairs: DataFrame) -> DataFrame:
    """``a, b``: for each component of ``pairs(a, b, root, root2, differ)`` the pair with the nearest sketches."""
    ends = pairs.selectExpr("inline(array(struct(root AS root, differ, a, b), struct(root2 AS root, differ, a, b)))")
    return ends.groupBy("root").agg(F.expr("min(struct(differ, a, b)) AS pair")).select("pair.a", "pair.b").distinct()


def pairs_left(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of ``pairs(a, b, root, root2, differ)`` that still lie in different components, by their present roots."""
    for end, root in (("a", "root"), ("b", "root2")):
        pairs = pairs.drop(root).join(roots.selectExpr(f"node AS {end}", f"root AS {root}"), end, "left")
        pairs = pairs.withColumn(root, F.coalesce(root, end))
    return pairs.where("root != root2")


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` but for near duplicates: of each component the smallest ``doc_id`` stays.

    Of repeated rows, and of different texts under that id, one stays. Texts
    without words are no duplicates and all stay.
    """
    named = written(near_duplicates(docs, words, percent), "similar-named")
    best = named.where("n_shingles > 0").groupBy("component_id").agg(F.expr("min(struct(doc_id, key)).key AS _key"))
    empty = named.where("n_shingles = 0").selectExpr("key AS _key")
    keyed = docs.select(F.struct("*").alias("doc"), row_key("doc_id", "text").alias("_key"))
    kept = keyed.join(best.select("_key").unionByName(empty).distinct(), "_key", "left_semi")
    return kept.dropDuplicates(["_key"]).select("doc.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's count of 4-word shingles and its component at a Jaccard similarity of 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, percent=85).drop("key")
