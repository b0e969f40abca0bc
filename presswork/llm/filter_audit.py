"""What each filter removes at every place in every order, and what it is worth on average.

Filters that overlap take the credit for one another: the first to run removes
what several of them reject. The states between no filter and all of them form a
lattice of subsets, and an order of filters is a path through it. Many orders
share an edge, so removals are counted once per edge. The number of orders that
reach an edge's start, times the number that leave its end, says how many run
through it: the weight of its removals in the Shapley value.

Documents are first reduced to counts per part and set of failed filters. All
that follows works on at most 2**n such counts per part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.llm.words import read_table, word_count

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = r"[#$%&*|]"
_LAST_ID = 2**63 - 1


class Edge(NamedTuple):
    """One filter applied in one state; both states and filters are bits."""

    before: int
    filter: int
    orders: int


def lattice_edges(filters: int, after: Mapping[int, int] | None = None) -> list[Edge]:
    """All edges between subsets of ``filters`` filters, with the number of orders that run through each.

    ``after`` may name, for a filter's place, the bits of those that must have
    run before it; edges that no allowed order takes are left out.
    """
    full, needs = (1 << filters) - 1, after or {}

    def steps(state: int) -> list[int]:
        return [1 << f for f in range(filters) if not state >> f & 1 and needs.get(f, 0) & ~state == 0]

    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full):  # a state's number is below those of all that follow from it
        for step in steps(state):
            reaching[state | step] += reaching[state]
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | step] for step in steps(state))
    edges = (Edge(s, step, reaching[s] * leaving[s | step]) for s in range(full) for step in steps(s))
    return [edge for edge in edges if edge.orders]


def edge_removals(counts: DataFrame, edges: Sequence[Edge]) -> DataFrame:
    """What happens on each edge in each part, zeros included.

    ``counts`` holds rows of ``part``, ``failed`` (bits of the failed filters),
    ``documents`` and any further numbers to add up over the documents lost.
    Rows of the same part and bits are added. Returns ``part``, the edge's
    ``before``, ``filter`` and ``orders``, then ``kept`` after it, ``removed`` by
    it, ``redundant`` (failing it but gone before), ``unique_fails`` (failing
    nothing else), each further number as ``<name>_lost``, and the filter's
    ``shapley``: its removals summed over all orders.
    """
    extra = [c for c in counts.columns if c not in ("part", "failed", "documents")]
    profiles = (
        counts.groupBy("part", "failed")
        .agg(*(F.sum(c).alias(c) for c in ("documents", *extra)))
        .groupBy("part")
        .agg(F.collect_list(F.struct("failed", "documents", *extra)).alias("profile"))
    )
    table = F.array(*(F.struct(*(F.lit(v).cast(t).alias(n) for n, v, t in zip(Edge._fields, e, ("int", "int", "long")))) for e in edges))
    at_edge = profiles.select("part", "profile", F.inline(table))

    def total(number: str, where) -> Column:
        chosen = F.filter("profile", lambda x: where(x["failed"]))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda n, x: n + x[number])

    before, own = F.col("before"), F.col("filter")

    def removed(failed: Column) -> Column:
        return (failed.bitwiseAND(own) != 0) & (failed.bitwiseAND(before) == 0)

    return at_edge.select(
        "part",
        *Edge._fields,
        total("documents", lambda failed: failed.bitwiseAND(before.bitwiseOR(own)) == 0).alias("kept"),
        total("documents", removed).alias("removed"),
        total("documents", lambda failed: (failed.bitwiseAND(own) != 0) & (failed.bitwiseAND(before) != 0)).alias("redundant"),
        total("documents", lambda failed: failed == own).alias("unique_fails"),
        *(total(c, removed).alias(f"{c}_lost") for c in extra),
    ).withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter")))


def order_steps(removals: DataFrame, filters: str, orders: Sequence[str] | None = None) -> DataFrame:
    """The edges of ``removals`` that each order takes, as ``filter_order`` and ``step`` from 1.

    Filters are named by one letter each, in the order of their bits. ``orders``
    defaults to all of them, which is meant for few filters.
    """
    orders = ["".join(o) for o in permutations(filters)] if orders is None else orders
    steps = [
        (order, i + 1, sum(1 << filters.index(f) for f in order[:i]), 1 << filters.index(order[i]))
        for order in orders
        for i in range(len(order))
    ]
    taken = removals.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    return removals.join(F.broadcast(taken), ["before", "filter"])  # as long as the orders, whatever the input


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails.

    A: too few words. B: too few different words. C: too many capitals. D: holds symbols.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = (
        word_count(text) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * word_count(text),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length(text),
        text.rlike(SYMBOLS),
    )
    return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (their ``lang``) and ``failed`` filters, with those labelled ``good`` and ``toxic``.

    Filter E, the last bit, fails texts that a smaller ``doc_id`` has too. Null
    texts and languages count as empty, and a null id as larger than any other.
    Of labels that repeat an id, the highest counts. Copies are added up before
    they meet, so a text that fills much of the table does not fill a task.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text_failures(text).alias("failed"),
    )
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marks = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")]
    alike = ["digest", "part", "failed", "good", "toxic"]
    groups = (
        judged.join(known, "doc_id", "left")
        .select("doc_id", "digest", "part", "failed", *marks)
        .groupBy("doc_id", *alike)
        .agg(F.count("*").alias("rows"))
        .groupBy(*alike)
        .agg(F.sum("rows").alias("rows"), F.min("doc_id").alias("first"), F.min_by("rows", "doc_id").alias("first_rows"))
    )
    originals = F.when(F.col("first") == F.min("first").over(Window.partitionBy("digest")), F.col("first_rows")).otherwise(0)
    summed = (
        groups.withColumn("originals", originals)
        .groupBy("part", "failed", "good", "toxic")
        .agg(F.sum("originals").alias("originals"), F.sum(F.col("rows") - F.col("originals")).alias("copies"))
    )
    copied = F.col("failed").bitwiseOR(F.lit(1 << FILTERS.index("E")))
    both = F.array(
        F.struct("failed", F.col("originals").alias("documents")), F.struct(copied.alias("failed"), F.col("copies").alias("documents"))
    )
    return summed.select("part", "good", "toxic", F.inline(both)).select(
        "part", "failed", "documents", *((F.col(c).cast("long") * F.col("documents")).alias(c) for c in ("good", "toxic"))
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effects of five filters on ``documents`` per language, at each step of all their orders."""
    counts = failure_counts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    steps = order_steps(edge_removals(counts, lattice_edges(len(FILTERS))), FILTERS)
    measures = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return steps.select("part", "filter_order", "step", *measures)
