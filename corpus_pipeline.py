"""Turn raw documents into token ids for training, stage by stage.

Toxic documents go, near copies are reduced to one, personal data is masked,
sources are mixed to their target weights, and the texts are encoded. Each stage
works on everything that the one before it kept, as written to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm import byte_pairs, mixing, near_copies, personal_data, toxicity
from presswork.llm.stored import stored
from presswork.llm.words import read_table


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it; Spark ignores case in names."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity machine, fitted on the labels, does not reject."""
    machine = toxicity.fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    score = unused_name(docs, "score")
    return docs.withColumn(score, toxicity.toxicity_score(spark, F.col("text"), machine)).filter(F.col(score) < toxicity.THRESHOLD).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; ids may be missing or repeated."""
    number = unused_name(docs, "number")
    numbered = stored(docs.withColumn(number, F.monotonically_increasing_id()))
    linked = near_copies.link_near_copies(numbered.select(F.col(number).alias("doc_id"), "text"))
    ids = numbered.select(F.col(number).alias("place"), F.col("doc_id").alias("id"))
    smallest = F.min(F.struct(F.col("id").isNull(), "id", "place"))
    kept = linked.join(ids, F.col("doc_id") == F.col("place")).groupBy("component_id").agg(smallest.alias("first"))
    return numbered.join(kept.select(F.col("first.place").alias(number)), number, "left_semi").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a mark in place of each piece of personal data; null texts stay null."""
    found = personal_data.find_personal_data(docs)
    masked = F.when(F.col("doc.text").isNotNull(), personal_data.redact(F.col("text"), F.concat("strict", "added")))
    changed = found.select("doc", masked.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*(new[c].alias(c) if c in new else F.col("doc").getField(c).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document: ``(doc_id, source, ids)``."""
    vocabulary = byte_pairs.share_vocabulary(spark)
    return docs.select("doc_id", "source", byte_pairs.encode(F.col("text"), vocabulary).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what one stage keeps is written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
