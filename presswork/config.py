"""Defaults shared by the jobs, and where jobs put the files they write.

Every job that writes (checkpoints, tables, models) writes below one shared
root folder. On a cluster that root is the folder named by
``spark.checkpoint.dir``, which every executor can reach. Only a local-mode
session without that setting gets a fresh temporary folder, so tests and
laptop runs work without configuration.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Producer name written into every published message.
DEFAULT_SPIDER = "ledgerbot"
# Base URL that index-page hrefs are appended to, by plain concatenation.
DEFAULT_BASE_URL = "http://archive.dailyledger.example"
# Host allowed by the domain filter (subdomains included).
DEFAULT_ALLOWED_DOMAIN = "dailyledger.example"
# Seed year indexes of the archive.
DEFAULT_SEED_PATTERN = r"^http://archive\.dailyledger\.example/years/[0-9]{4}/index(-[0-9]+)?\.html$"
# Category the analysis jobs train on.
DEFAULT_CATEGORY = "asia"
# Hashed feature width, clusters and k-means seed of the cluster model.
DEFAULT_NUM_FEATURES = 20
DEFAULT_K = 10
DEFAULT_SEED = 0
# Word-vector settings: vector size, minimum count and context window.
DEFAULT_VECTOR_SIZE = 3
DEFAULT_MIN_COUNT = 0
DEFAULT_WINDOW = 5
# Neighbours listed per probe word.
DEFAULT_NEIGHBOURS = 5

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder jobs write below.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the session runs in local mode, a fresh temporary
    folder is created and registered as the checkpoint folder; on a cluster
    an unset folder is an error, because a machine-local folder is not
    visible to other executors.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all executors share"
        )
    root = tempfile.mkdtemp(prefix="presswork-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` (eagerly) to the shared checkpoint folder, cutting its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below :func:`work_root` for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of one-file Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
