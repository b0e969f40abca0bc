"""Quality rules as a short-circuit cascade.

Counts per text come first, and texts that fail the basic limits are out. The
remaining rules are tried one after the other, and a text leaves at the first
it breaks. Their order is the one that rejects most per unit of work, as
measured on a bounded sample; it changes the cost only, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.words import WORD, read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Documents on which the cost and the rejections of each rule are measured.
SAMPLE_ROWS = 1000

# Each rule is true for texts to reject.
RULES = {
    "symbols": "10 * n_symbols > 3 * n_words",
    "word length": "word_chars > 15 * n_words or word_chars < 2 * n_words",
    "repeated lines": "3 * n_dup_lines > size(split(text, '\\n'))",
    "capitals": r"2 * regexp_count(text, '\\p{Lu}') > regexp_count(text, '\\p{L}')",
    "shouting": "5 * regexp_count(text, '!!') > n_words",
    # New words get rarer as a text goes on, so the limit grows with the root of its length.
    "few different words": "size(array_distinct(words)) < 1.5 * sqrt(n_words)",
}


def count_words(docs: DataFrame) -> DataFrame:
    """Rows of ``(doc_id, text, words, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``, one per input row.

    Needs ``doc_id`` and ``text``; a null text counts as empty. ``n_repeat_words``
    is the number of words that lie in five-word windows found more than once.
    Windows are compared by 64-bit hashes, and sorted only where any repeat.
    """
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    hashes = F.when(
        F.size("words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))
        ),
    )
    by_hash = F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))),
    )
    repeated = F.filter(
        "by_hash", lambda w, i: (w.hash == F.get("by_hash", i - 1).hash) | (w.hash == F.get("by_hash", i + 1).hash)
    )
    starts = F.sort_array(F.transform("repeated", lambda w: w.start))
    # A repeated window adds the words that the one before it has not covered.
    covered = F.transform("starts", lambda s, i: F.when(i == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), s - F.get("starts", i - 1))))
    kept = ["doc_id", "text", "words", "lines"]
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", "text", words.alias("words"), lines.alias("lines"))
        .select(*kept, hashes.alias("hashes"))
        .select(*kept, by_hash.alias("by_hash"))
        .select(*kept, F.coalesce(repeated, F.array().cast("array<struct<hash:bigint,start:int>>")).alias("repeated"))
        .select(*kept, starts.alias("starts"))
        .select(
            "doc_id",
            "text",
            "words",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.aggregate(covered, F.lit(0), lambda total, n: total + n).cast("long").alias("n_repeat_words"),
        )
    )


def order_rules(counted: DataFrame, rules: dict[str, str], rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, those first that reject most of a sample per second; rules that reject nothing come last, cheapest first."""
    sample = counted.limit(rows).persist()
    sample.count()

    def measured(rule: Column) -> tuple[int, float]:
        start = time.perf_counter()
        return sample.agg(F.count_if(rule)).first()[0], time.perf_counter() - start

    measured(F.lit(False))  # compiles the scan of the sample
    figures = {name: measured(F.expr(rule)) for name, rule in rules.items()}
    sample.unpersist()
    return sorted(rules, key=lambda name: (-figures[name][0] / figures[name][1], figures[name][1]))


def judge_documents(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """The counts of each document, whether it fails the basic limits, and whether it passes every rule (``kept``).

    Rules are SQL conditions over the columns of :func:`count_words`. An empty
    table gives no rows; repeated rows are judged one by one.
    """
    rules = RULES if rules is None else rules
    counted = count_words(docs)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    kept = F.when(F.col("base_failed"), False)
    for name in order_rules(counted, rules):
        kept = kept.when(F.expr(rules[name]), False)
    return counted.withColumn("base_failed", failed).withColumn("kept", kept.otherwise(True))


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document of ``documents``."""
    return judge_documents(read_table(spark, tables_dir, "documents")).drop("text", "words")
