"""Join documents whose five-word shingles overlap in three quarters or more.

Each document's shingles are dealt by hash into blocks, and a block is the XOR
of its shingles' hashes. One shingle more or less changes one block, so the
number of differing blocks never exceeds the number of differing shingles, and
documents this similar must agree in some of them (pigeonhole). Documents of one
size band use the same number of blocks; those near the edge of a band take part
in both. Pairs that meet in a block are first compared by parity bits, whose
Hamming distance is a lower bound too, and those left by their exact shingles.

Small blocks are compared pair by pair. Of a large block, only texts that are not
in one component yet are compared, by their parity bits and inside one worker. Of
the pairs that these allow, just enough to connect their texts go on to the exact
comparison. Where one of these fails, the others that it stood for are compared
too, so that no link between components is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.stored import stored
from presswork.llm.words import read_table

SHINGLE = 5
PERCENT = 75
# Up to so many shingles, each is a block of its own; larger sets have 1.5 to 3 shingles in a block.
SINGLE = 48
# Blocks compared per document. At three quarters overlap, a block agrees with a chance of over one third.
BLOCKS = 64
PARITY_BITS = 2048
# Longs of the parity bits folded together, which travel with the members of small groups.
FOLDED = 4
# Blocks of at most so many texts are compared pair by pair.
SMALL = 32
# Larger blocks are dealt into parts of about so many texts, and any two parts meet in one worker.
PART = 2048
# Parts that a group is dealt into where its texts are joined with what belongs to all of them.
PARTS = 16
# A text that fills more than this fraction of the table, one in so many rows, is not shuffled to one place.
FREQUENT = 1000
# Texts whose shingles are held in memory at a time.
AT_ONCE = 500
# An overlap of p percent leaves (100 - p) / (100 + p) of both sizes together to differ.
SAME, OTHER = 100 - PERCENT, 100 + PERCENT

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SKETCH = "doc_id long, n_shingles long, class long, keys array<long>, parity array<long>, folded array<long>"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text; of all its words together if they are fewer than five."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE, len(words))
    if not size:
        return hashes
    out = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        out = _mix(out + hashes[k : len(words) - size + 1 + k])
    return np.unique(out)


def block_keys(own: np.ndarray) -> np.ndarray:
    """The XOR of each block together with its place, for the first blocks in an order drawn by hash.

    Of blocks with a single shingle, similar sets share at least PERCENT, and so one that comes before the last PERCENT, less one.
    """
    keys = []
    if len(own) * 3 <= SINGLE * 4:
        keys.append(_mix(own[: len(own) + 1 - -(-len(own) * PERCENT // 100)]))
    if len(own) > SINGLE:
        band = int(np.log2(len(own) / 1.5))
        for bits in (band, band - 1) if len(own) < 2 * 2**band else (band,):
            place = own >> np.uint64(64 - bits)
            starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            places = _mix(place[starts] + np.uint64(bits << 58))
            first = np.argsort(places)[:BLOCKS]
            keys.append(_mix(np.bitwise_xor.reduceat(_mix(own), starts)[first] ^ places[first]))
    return np.concatenate(keys) if keys else own


def _class(own: np.ndarray) -> int:
    """One number for all texts with these shingles."""
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), signed=True)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, AT_ONCE):
            yield batch.slice(start, AT_ONCE)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = shingles(text.as_py())
            parity = np.bincount((own % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
            parity = np.packbits(parity.astype(bool)).view(np.int64)
            folded = np.bitwise_xor.reduce(parity.reshape(-1, FOLDED))
            rows.append((doc_id, len(own), _class(own), block_keys(own).view(np.int64), parity, folded))
        kinds = (pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3)
        columns = zip(*rows) if rows else ([] for _ in kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "n_shingles", "class", "keys", "parity", "folded"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        own = [shingles(text.as_py()) for text in batch.column(0)]
        columns = [pa.array(map(_class, own), pa.int64()), pa.array([x.view(np.int64) for x in own], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["class", "own"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of ``(group, class)`` rows sorted by both, those of groups with several classes.

    The groups at either end of a batch may go on in another one and are kept.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        group, own = (batch.column(i).to_numpy() for i in range(2))
        new = np.r_[True, (group[1:] != group[:-1]) | (own[1:] != own[:-1])]
        group, own = group[new], own[new]
        same = group[1:] == group[:-1]
        kept = np.r_[False, same] | np.r_[same, False] | np.isin(group, group[[0, -1]])
        yield pa.RecordBatch.from_arrays([pa.array(group[kept]), pa.array(own[kept])], names=["group", "class"])


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for all nodes of ``(a, b)`` links: the smallest node that each can reach."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        ahead = labels.select(F.col("node").alias("component"), F.col("component").alias("ahead"))
        step = stored(
            labels.join(near, "node")
            .join(ahead, "component")
            .select("node", F.least("component", "near", "ahead").alias("component"), F.col("component").alias("before"))
        )
        labels = step.select("node", "component")
        if not step.filter("component <> before").limit(1).count():
            return labels


def _overlap(a: str, b: str) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= PERCENT * (F.size(a) + F.size(b) - shared)


def _named_in(table: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """Rows of ``table`` whose class is in that column of ``pairs``; where these are few, the others are not shuffled."""
    return table.join(pairs.select(F.col(side).alias("class")).distinct(), "class", "left_semi")


def _close(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The stored ``(a, b)`` pairs of classes whose parity bits allow them to overlap enough."""
    given = pairs
    for side in ("a", "b"):
        named = _named_in(sketches.select("class", "n_shingles", "parity"), given, side)
        pairs = pairs.join(named.withColumnsRenamed({"class": side, "n_shingles": f"n_{side}", "parity": f"parity_{side}"}), side)
    distance = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return pairs.filter(OTHER * distance <= SAME * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The stored ``(a, b)`` pairs of classes that overlap enough."""
    given = pairs
    for side in ("a", "b"):
        own = _named_in(sets, given, side).dropDuplicates(["class"])
        pairs = pairs.join(own.withColumnsRenamed({"class": side, "own": f"own_{side}"}), side)
    return pairs.filter(_overlap("own_a", "own_b")).select("a", "b")


def _as_side(members: DataFrame, side: str) -> DataFrame:
    """``members`` with their ``class`` named ``side``, and ``side`` added to the names of what else is compared."""
    names = {"class": side} | {c: f"{c}_{side}" for c in ("component", "n_shingles", "folded")}
    return members.withColumnsRenamed(names)


def _may_overlap() -> Column:
    """Whether the sizes and folded parity bits of ``a`` and ``b`` allow them to overlap enough."""
    n_a, n_b = F.col("n_shingles_a"), F.col("n_shingles_b")
    distance = sum(F.bit_count(F.col("folded_a")[i].bitwiseXOR(F.col("folded_b")[i])) for i in range(FOLDED))
    return (PERCENT * n_a <= 100 * n_b) & (PERCENT * n_b <= 100 * n_a) & (OTHER * distance <= SAME * (n_a + n_b))


def _pairs_within(groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """``(a, b)`` for the members of small groups that are in different components and may overlap enough."""
    few = groups.filter(F.col("members") <= SMALL).select("group", "class", "component")
    few = few.join(sketches.select("class", "n_shingles", "folded"), "class")
    pairs = _as_side(few, "a").join(_as_side(few, "b"), "group").filter("a < b AND component_a <> component_b")
    return pairs.filter(_may_overlap()).select("a", "b").distinct()


def _pairs_allowed(every: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    """A function that finds pairs in two parts of a block, or in one, whose sizes and parity bits allow them to overlap enough.

    It gives ``every`` such pair of different components, or as few as connect the
    components that have one, those with the least distance first.
    """

    def pairs(key: tuple, texts: pa.Table) -> pa.Table:
        across = key[1] != key[2]
        texts = texts.sort_by("n_shingles")
        own, sizes, part = (texts[c].to_numpy() for c in ("class", "n_shingles", "part"))
        component = texts["component"].to_numpy().copy()
        parity = pc.list_flatten(texts["parity"]).to_numpy().view(np.uint64).reshape(len(own), -1)
        ends = np.searchsorted(sizes, sizes * 100 // PERCENT, side="right")
        a, b = [own[:0]], [own[:0]]
        for i, end in enumerate(ends):
            apart = component[i + 1 : end] != component[i]
            if across:
                apart &= part[i + 1 : end] != part[i]
            others = np.flatnonzero(apart) + i + 1
            if not len(others):
                continue
            distance = np.bitwise_count(parity[others] ^ parity[i]).sum(axis=1, dtype=np.int64)
            near = OTHER * distance <= SAME * (sizes[others] + sizes[i])
            others, distance = others[near], distance[near]
            if not every and len(others):
                others = others[np.argsort(distance, kind="stable")]
                met, first = np.unique(component[others], return_index=True)
                others = others[first]
                component[np.isin(component, met)] = component[i]
            a.append(np.minimum(own[i], own[others]))
            b.append(np.maximum(own[i], own[others]))
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.table({"group": np.full(len(a), key[0].as_py()), "a": a, "b": b})

    return pairs


def _pairs_in_large(blocks: DataFrame, sketches: DataFrame, every: bool, across: bool = True) -> DataFrame:
    """``(group, a, b)`` for texts of large blocks that are in different components and may overlap enough; see :func:`_pairs_allowed`.

    Unless ``across``, texts meet only those of their own part, which differs from block to block.
    """
    parts = F.ceil(F.col("members") / PART)
    dealt = blocks.withColumn("part", F.pmod(F.xxhash64("class", "group"), parts))
    if across:
        dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    else:
        dealt = dealt.withColumn("other", F.col("part"))
    met = dealt.select("group", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "class", "component")
    texts = met.join(sketches.select("class", "n_shingles", "parity"), "class")
    return texts.groupBy("group", "low", "high").applyInArrow(_pairs_allowed(every), "group long, a long, b long")


def _beside(members: DataFrame, common: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """``members`` joined with what is common to all with the same ``on``, of which one may hold much of the table."""
    part = F.pmod(F.xxhash64("class"), F.lit(PARTS)).cast("int")
    copies = common.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return members.withColumn("part", part).join(copies, [*on, "part"], how).drop("part")


def _apart(blocks: DataFrame, joined: DataFrame | None) -> DataFrame:
    """``(group, class)`` rows of blocks that hold texts not joined yet, with each one's ``component`` and the number of ``members``.

    Of blocks with the same texts, one is left.
    """
    placed = blocks.withColumn("component", F.col("class"))
    if joined is not None:
        placed = blocks.join(joined, F.col("class") == F.col("node"), "left").select("group", "class", F.coalesce("component", "class").alias("component"))
    texts = placed.groupBy("group").agg(
        F.count("*").alias("members"), F.bit_xor("class").alias("all"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    open_blocks = texts.filter("low <> high").groupBy("members", "all").agg(F.min("group").alias("group")).select("group", "members")
    return _beside(placed, open_blocks, ["group"])


def _shingle_sets(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """``(class, own)``: the shingles of the texts in the stored ``(a, b)`` pairs; some may repeat, or belong to other texts with the same ids."""
    compared = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    ids = stored(sketches.join(compared, "class", "left_semi").select(F.col("doc_id").alias("wanted_id")).distinct())
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text")
    return stored(texts.mapInArrow(_sets, "class long, own array<long>"))


def link_near_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row: the smallest id reachable over links, its own included.

    Documents link when 100 * shared shingles >= 75 * all their shingles.
    Texts that are null or have no words link with nothing. Rows that repeat an
    id are judged one by one; a component without any id has a null
    ``component_id``. An empty table gives no rows.
    """
    rows = stored(docs.select("doc_id", "text").mapInArrow(_sketches, _SKETCH))
    filled = rows.filter("n_shingles > 0")
    # Equal sets are one class, which one of its documents stands for.
    sketches = stored(
        filled.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("n_shingles", "parity", "folded")))
    )
    # Most blocks belong to one text. Sorted by range, these are dropped after a single shuffle, and a block of very many texts is spread out.
    keyed = filled.select(F.explode("keys").alias("group"), "class").repartitionByRange("group", "class").sortWithinPartitions("group", "class")
    blocks = stored(_apart(stored(keyed.mapInArrow(_repeated, "group long, class long")).distinct(), None))
    pairs = stored(_close(stored(_pairs_within(blocks, sketches)), sketches))
    links = stored(_similar(pairs, _shingle_sets(pairs, sketches, docs)))
    joined = components(links)
    large = blocks.filter(F.col("members") > SMALL)
    # Texts of very large blocks first meet in one part each, which joins most of those that are alike.
    largest = large.filter(F.col("members") > PART).select("group", "class")
    if not largest.isEmpty():
        pairs = stored(_pairs_in_large(_apart(largest, joined), sketches, every=False, across=False).select("a", "b").distinct())
        links = links.union(stored(_similar(pairs, _shingle_sets(pairs, sketches, docs))))
        joined = components(links)
    large = large.select("group", "class")
    for every in (False, False, True):
        found = stored(_pairs_in_large(_apart(large, joined), sketches, every))
        pairs = stored(found.select("a", "b").distinct())
        if pairs.isEmpty():
            break
        similar = stored(_similar(pairs, _shingle_sets(pairs, sketches, docs)))
        links = links.union(similar)
        joined = components(links)
        # A pair that connects two components may fail where another one does not. Blocks without such pairs are done.
        failed = stored(found.join(similar, ["a", "b"], "left_anti").select("group").distinct())
        large = large.join(failed, "group", "left_semi")
    classes = sketches.select("class", "doc_id", "copies")
    placed = stored(classes.join(joined.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class")))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = stored(_beside(placed, smallest, ["component"]).select("class", "copies", "component_id"))
    # Fewer than FREQUENT texts can make up so much of the table.
    frequent = F.broadcast(named.filter(F.col("copies") * FREQUENT > rows.count()))
    result = ["doc_id", "n_shingles", "component_id"]
    own = rows.select("doc_id", "n_shingles", "class")
    filled = own.filter("n_shingles > 0")
    return (
        filled.join(frequent, "class")
        .select(result)
        .union(filled.join(frequent, "class", "left_anti").join(named, "class").select(result))
        .union(own.filter("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link the near copies among all ``documents``."""
    return link_near_copies(read_table(spark, tables_dir, "documents"))
