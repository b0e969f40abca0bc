"""Exact search for the vectors with the highest inner product.

Queries and candidates are dealt into tiles of bounded size. Every pair of a
query tile and a candidate tile is one matrix product, of which each query
keeps its best few; the short lists are then merged in a tree, so neither a
vector nor a query gathers more than a bounded number of rows in one place.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.llm.words import read_table

TOP = 5
QUERY_STEP = 50
SCALE = 256
# Vectors in a tile, on average.
QUERY_TILE = 4096
CANDIDATE_TILE = 4096
# Lists that are merged at a time.
FAN_IN = 64
# Scores held in memory at a time.
_SCORES = 1 << 22

_LISTS = "query_id long, vec_id long, score long, tile int"


def quantize(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component, as ``array<bigint>``; null unless all components are finite."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * scale)))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors as rows; missing components of short ones count as zero."""
    lists = table.column("vector").combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _best_of_tile(top: int):
    def best(key, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        empty = pa.table({n: pa.array([], t) for n, t in zip(("query_id", "vec_id", "score", "tile"), (pa.int64(),) * 3 + (pa.int32(),))})
        if not queries.num_rows or not candidates.num_rows:
            return empty
        width = max(int(pa.compute.max(pa.compute.list_value_length(t.column("vector"))).as_py() or 0) for t in (queries, candidates))
        q, c = _matrix(queries, width), _matrix(candidates, width)
        q_ids, c_ids = (t.column("vec_id").to_numpy() for t in (queries, candidates))
        # Candidates stand in order of id, so that among equal scores the first is the one to keep.
        by_id = np.argsort(c_ids, kind="stable")
        c, c_ids = c[by_id], c_ids[by_id]
        # Doubles hold the sums exactly up to 2**53; beyond, integers are multiplied, only slower.
        bound = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * max(1, width)
        kind = np.float64 if bound < 2**53 else np.int64
        c = c.T.astype(kind)
        found = []
        for start in range(0, len(q), step := max(1, _SCORES // len(c_ids))):
            scores = (q[start : start + step].astype(kind) @ c).astype(np.int64)
            own = q_ids[start : start + step]
            at = np.arange(len(own))[:, None]
            others = own[:, None] != c_ids
            keep = min(top, len(c_ids))
            if bound < 2**62 / len(c_ids):
                order = scores * len(c_ids) - np.arange(len(c_ids))
                order[~others] = -np.iinfo(np.int64).max  # the query itself comes last
                picked = np.argpartition(-order, keep - 1, axis=1)[:, :keep] if keep < len(c_ids) else np.broadcast_to(np.arange(len(c_ids)), scores.shape)
                picked = picked[at, np.argsort(-order[at, picked], axis=1, kind="stable")]
            else:
                picked = np.argsort(~scores, axis=1, kind="stable")  # ~x falls as x rises and can't overflow
            valid = others[at, picked]
            valid &= np.cumsum(valid, axis=1) <= top
            rows, cols = np.nonzero(valid)
            hits = picked[rows, cols]
            found.append((own[rows], c_ids[hits], scores[rows, hits]))
        columns = [pa.array(np.concatenate(x)) for x in zip(*found)]
        tile = pa.array(np.full(len(columns[0]), key[1].as_py(), dtype=np.int32))
        return pa.table([*columns, tile], names=["query_id", "vec_id", "score", "tile"])

    return best


def _tiles(count: int, size: int) -> int:
    return max(1, math.ceil(count / size))


def top_inner_products(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """For each query the ``top`` candidates of highest inner product: ``(query_id, rank, vec_id, score)``.

    Both inputs have ``vec_id long`` and ``vector array<bigint>``. Rows null in
    either take no part; a query never finds its own id; equal scores go to the
    smaller id; a query with fewer candidates gets them all. A candidate id that
    occurs twice is listed twice. Scores are 64-bit sums.
    """
    # Fresh column identities: both sides may come from one table, and a cogroup would then mix their columns up.
    queries, candidates = (
        x.select(F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector")).dropna() for x in (queries, candidates)
    )
    across, down = _tiles(queries.count(), QUERY_TILE), _tiles(candidates.count(), CANDIDATE_TILE)

    def dealt(rows: DataFrame, own: str, tiles: int, other: str, copies: int) -> DataFrame:
        """Each row goes to its own tile, once for every tile of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        )

    pairs = dealt(queries, "query_tile", across, "tile", down).groupBy("query_tile", "tile")
    lists = pairs.cogroup(dealt(candidates, "tile", down, "query_tile", across).groupBy("query_tile", "tile")).applyInArrow(
        _best_of_tile(top), _LISTS
    )
    best_first = (F.col("score").desc(), F.col("vec_id"))
    while down > FAN_IN:
        down = _tiles(down, FAN_IN)
        merged = Window.partitionBy("query_id", "tile").orderBy(*best_first)
        lists = lists.withColumn("tile", F.col("tile") % down).withColumn("rank", F.row_number().over(merged)).filter(F.col("rank") <= top).drop("rank")
    last = Window.partitionBy("query_id").orderBy(*best_first)
    return lists.withColumn("rank", F.row_number().over(last)).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every 50th vector of ``embeddings``, by integer inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % QUERY_STEP == 0), vectors)
