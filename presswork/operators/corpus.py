"""Corpus building, tokenization and term statistics.

Tokenization and stop-word removal are the ``pyspark.ml`` transformers the
cluster model itself uses, so statistics computed here see exactly the
tokens the model sees.
"""

from __future__ import annotations

from pyspark.ml.feature import RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions.text import corpus_text, join_paragraphs, normalize_text


def to_corpus(articles: DataFrame, sep: str = "", id_col: str = "_id") -> DataFrame:
    """``(doc_id, text)``: the id as a string and the cleaned joined paragraphs."""
    return articles.select(
        F.col(id_col).cast("string").alias("doc_id"), corpus_text(F.col("article"), sep).alias("text")
    )


def joined_paragraphs(articles: DataFrame, sep: str = "") -> DataFrame:
    """``(_id, joined)``: each article's paragraphs joined with ``sep``."""
    return articles.select("_id", join_paragraphs(F.col("article"), sep).alias("joined"))


def normalized_text(articles: DataFrame, sep: str = "") -> DataFrame:
    """``(_id, text)``: each article's joined paragraphs, cleaned."""
    return articles.select("_id", normalize_text(join_paragraphs(F.col("article"), sep)).alias("text"))


def tokenizer(input_col: str = "text", output_col: str = "tokens", drop_empty: bool = False):
    """Lower-case and split at every single whitespace character.

    Two separators in a row give an empty token; trailing empty tokens are
    dropped. ``drop_empty`` removes all empty tokens.
    """
    if drop_empty:
        return RegexTokenizer(
            inputCol=input_col, outputCol=output_col, pattern="\\s", gaps=True, minTokenLength=1, toLowercase=True
        )
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_remover(stop_words: list[str], input_col: str = "tokens", output_col: str = "terms"):
    """Drop tokens whose lower-case form is on the list; order and repeats stay."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=stop_words, caseSensitive=False)


def tokenize(corpus: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Add ``tokens`` to a corpus of ``(doc_id, text)``."""
    return tokenizer(drop_empty=drop_empty).transform(corpus)


def remove_stop_words(tokens: DataFrame, stop_words: list[str], output_col: str = "terms") -> DataFrame:
    """Add the stop-word-free ``terms`` (or ``output_col``) to rows with ``tokens``."""
    return stop_words_remover(stop_words, "tokens", output_col).transform(tokens)


def corpus_vocabulary(tokens: DataFrame) -> DataFrame:
    """Distinct words with occurrence and document counts, in one aggregation.

    Each document contributes one ``(word, 1, 0)`` per occurrence and one
    ``(word, 0, 1)`` per distinct word (``array_distinct`` within the row), so
    a single partially aggregated shuffle by word gives both counts.
    """
    pairs = F.concat(
        F.transform("tokens", lambda t: F.struct(t.alias("word"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(
            F.array_distinct("tokens"), lambda t: F.struct(t.alias("word"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))
        ),
    )
    return (
        tokens.select(F.explode(pairs).alias("e"))
        .groupBy(F.col("e.word").alias("word"))
        .agg(F.sum("e.occ").cast("long").alias("n_occurrences"), F.sum("e.doc").cast("long").alias("n_docs"))
    )


def term_counts(terms: DataFrame, group_cols: list[str], terms_col: str = "terms") -> DataFrame:
    """Occurrences of each non-empty term per group, repeats included.

    ``explode_outer`` keeps Spark from inferring a ``size(terms) > 0`` filter,
    which would run tokenization a second time for every document.
    """
    exploded = terms.select(*group_cols, F.explode_outer(terms_col).alias("term")).where(F.col("term") != "")
    return exploded.groupBy(*group_cols, "term").agg(F.count(F.lit(1)).alias("n"))


def top_terms(counts: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """Top ``k`` terms per group by count, ties by term in code-point order.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per group in each
    partition before the shuffle (window group limit).
    """
    w = Window.partitionBy(group_col).orderBy(F.col("n").desc(), F.col("term").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(group_col, "rank", "term", "n")
    )


def trending_terms(articles: DataFrame, k: int = 10) -> DataFrame:
    """Per ``month``, the ``k`` terms whose share of articles rose most over the month before.

    ``articles`` has ``month`` (its first day) and ``terms``. Each article counts
    once for a term, however often it repeats it. Only rises above 0 are ranked,
    compared as exact fractions, ties by term in code-point order; a month that
    follows one without articles has no rows. Returns ``(month, rank, term,
    share, previous_share)``.
    """
    # The empty term, which is never ranked, stands for the article itself: its count is the month's number of articles.
    terms = F.array_union(F.coalesce("terms", F.array().cast("array<string>")), F.array(F.lit("")))
    counts = articles.select("month", F.explode(terms).alias("term")).groupBy("month", "term").agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("long")
    both = F.array(
        F.struct(F.col("month"), F.col("n").alias("n"), zero.alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), zero.alias("n"), F.col("n").alias("before")),
    )
    shifted = counts.select("term", F.inline(both)).groupBy("month", "term").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
    months = shifted.where("term = '' AND n > 0 AND before > 0").select(
        "month", F.col("n").alias("articles"), F.col("before").alias("articles_before")
    )
    # All terms of a month share both denominators, so the numerator orders their rises.
    rise = F.col("n").cast("decimal(19,0)") * F.col("articles_before").cast("decimal(19,0)") - F.col("before").cast(
        "decimal(19,0)"
    ) * F.col("articles").cast("decimal(19,0)")
    rising = shifted.where("term <> ''").join(months, "month").withColumn("rise", rise).where("rise > 0")
    order = Window.partitionBy("month").orderBy(F.col("rise").desc(), "term")
    return (
        rising.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select(
            "month", "rank", "term", (F.col("n") / F.col("articles")).alias("share"), (F.col("before") / F.col("articles_before")).alias("previous_share")
        )
    )


def approx_distinct_terms(terms: DataFrame, group_col: str = "category", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty terms per group (0 for none)."""
    t = F.explode_outer("terms").alias("term")
    exploded = terms.select(group_col, t)
    real = F.when(F.col("term") != "", F.col("term"))
    return exploded.groupBy(group_col).agg(F.approx_count_distinct(real, rsd).cast("double").alias("n_terms"))


def length_quantiles(
    tokens: DataFrame, group_col: str = "category", accuracy: int = 10_000
) -> DataFrame:
    """Exact document count and approximate p50/p90/p99 of token counts per group.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    partition, with rank error ``1/accuracy``; every result is an observed
    length.
    """
    lengths = tokens.select(group_col, F.size("tokens").alias("n_tokens"))
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_docs"), q.alias("q")).select(
        group_col,
        "n_docs",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )
