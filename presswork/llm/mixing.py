"""Mix sources to target weights by repeating documents.

Words are counted per source, each source gets a target share of the mix, and
the ratio of target to size is the source's repetition rate. Every document is
taken floor(rate) times, plus once more when a number drawn from a hash of its
id falls below the fraction, so a rerun takes the same copies and no order or
state is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.config import checkpoint
from presswork.llm.words import read_table, word_count
from presswork.operators.joins import broadcast_if_small

# Weights given to the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
# Words in the mix, as a share of all words.
SHARE = 1.5
# No source is repeated more often than this.
MAX_RATE = 2.0
SEED = 17

_DRAW_RANGE = 1 << 52


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_rate: float = MAX_RATE
) -> DataFrame:
    """Target words per source, from rows of ``(source, source_size)``.

    Sources take ``share`` of all words in proportion to their weights, but at
    most ``max_rate`` times their own size; what a full source leaves is shared
    by weight among the others. With sources ordered by ``limit / weight``,
    those before some point are full and the rest meet one common level of
    words per weight, which is the largest level found along that order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    weighted = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * F.lit(float(max_rate))).alias("limit"),
        (F.sum("source_size").over(every) * F.lit(float(share))).alias("budget"),
    )
    filled_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled_first.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _draw(doc_id: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on the id and the seed alone."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(_DRAW_RANGE)) / F.lit(float(_DRAW_RANGE))


def plan_mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    max_rate: float = MAX_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Rows of ``(doc, size, source_size, target, copies)``; ``doc`` is the whole input row as a struct.

    Needs the columns ``doc_id``, ``text`` and ``source``; any others travel
    inside ``doc`` and cannot clash. A null text has size 0; documents without
    a source form a source of their own, last in order. Rows that repeat an id
    draw the same number. An empty table gives an empty mix.
    """
    sized = docs.select(F.struct("*").alias("doc"), F.col("source").alias("of"), word_count(F.col("text")).alias("size"))
    sizes = sized.groupBy(F.col("of").alias("source")).agg(F.sum("size").alias("source_size"))
    # The targets are one short row per source: computed once, then joined to every document.
    targets = broadcast_if_small(checkpoint(source_targets(sizes, weights, share, max_rate)))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    extra = (_draw(F.col("doc.doc_id"), seed) < rate - F.floor(rate)).cast("long")
    return sized.join(targets, F.col("of").eqNullSafe(F.col("source"))).select(
        "doc", "size", "source_size", "target", (F.floor(rate) + extra).alias("copies")
    )


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as often as :func:`plan_mix` takes it, with its own columns."""
    planned = plan_mix(docs, **settings).filter("copies > 0")
    return planned.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document of ``documents`` the mix takes, repeats counted."""
    return plan_mix(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
