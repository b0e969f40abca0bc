"""Cut a corpus into shards of equal bytes by a histogram sort.

Every row has a 63-bit sort key. A histogram of exact bytes per key cell
places each boundary between shards to within one cell; only the cells that
hold a boundary are counted again at a finer grain, until every boundary is
close enough to its target. Only then do rows move, once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.config import checkpoint
from presswork.llm.words import read_table

SHARDS = 16
# A boundary may miss its target by this share of a shard's bytes.
TOLERANCE = 0.001
KEY_BITS = 63
# Bits of the key that the first histogram tells apart, and those that each refinement adds.
FIRST_BITS = 12
NEXT_BITS = 8
# Rows that are numbered together within a shard, on average.
ROWS_PER_CELL = 100_000


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for its line end; a null text has none."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long")


def sort_key(*columns: Column) -> Column:
    """A 63-bit key that spreads rows evenly and depends on their content alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def _cell(bits: int) -> Column:
    return F.shiftright("key", KEY_BITS - bits)


def find_boundaries(sizes: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[int]:
    """The ``shards - 1`` keys at which the next shard begins, from rows of ``(key, size)``.

    ``sizes`` is read once per refinement, two or three times for most inputs.
    The driver sees cells only: at most 2**12 at first, then 2**8 for each boundary.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    best = {k: (math.inf, 0) for k in range(1, shards)}
    open_cells: dict[int, tuple[int, list[int]]] = {0: (0, list(best))}  # cell: bytes below it, boundaries inside
    bits, step = 0, FIRST_BITS
    while open_cells and total:
        inside = sizes if bits == 0 else sizes.where(_cell(bits).isin(list(open_cells)))
        bits, parent_shift = bits + step, step
        cells = inside.groupBy(_cell(bits).alias("cell")).agg(F.sum("size"), F.count("*")).collect()
        refined: dict[int, tuple[int, list[int]]] = {}
        for parent, (below, wanted) in open_cells.items():
            for cell, size, rows in sorted(c for c in cells if c[0] >> parent_shift == parent):
                for k in wanted:
                    target = total * k / shards
                    edges = ((abs(below - target), cell), (abs(below + size - target), cell + 1))
                    best[k] = min(best[k], *((miss, edge << (KEY_BITS - bits)) for miss, edge in edges))
                    splits = below < target < below + size and rows > 1 and bits < KEY_BITS
                    if splits and best[k][0] > tolerance * total / shards:
                        refined.setdefault(cell, (below, []))[1].append(k)
                below += size
        open_cells, step = refined, min(NEXT_BITS, KEY_BITS - bits)
    return sorted(key for _, key in best.values())


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Rows of ``(doc, size, key, shard, slot)``; ``doc`` is the whole input row as a struct.

    Shards hold near equal bytes, and slots number a shard's rows from 0
    without gaps, in key order. Needs ``doc_id`` and ``text``, either of which
    may be null. Rows equal in both share a key and so a shard. An empty table
    gives no rows.

    Numbering never puts a shard into one task: rows are numbered within small
    key cells, and each cell starts where the counts of those before it end.
    """
    keyed = docs.select(
        F.struct("*").alias("doc"), byte_size(F.col("text")).alias("size"), sort_key(F.col("doc_id"), F.col("text")).alias("key")
    )
    sizes = checkpoint(keyed.select("key", "size"))
    rows = sizes.count()
    boundaries = find_boundaries(sizes, shards, tolerance)
    shard = sum((F.col("key") >= b).cast("int") for b in boundaries) if boundaries else F.lit(0)
    bits = max(FIRST_BITS, math.ceil(math.log2(max(1, rows) / ROWS_PER_CELL)))
    place = {"shard": shard, "cell": _cell(bits)}

    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.withColumns(place)
        .groupBy("shard", "cell")
        .count()
        .select("shard", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "cell").orderBy("key")
    return (
        keyed.withColumns(place)
        .join(starts, ["shard", "cell"])
        .select("doc", "size", "key", "shard", (F.col("start") + F.row_number().over(within) - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard, slot, size and checksum of every document of ``documents``, in 16 shards of equal bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return shard_by_bytes(docs).select(
        "doc.doc_id",
        "size",
        F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
