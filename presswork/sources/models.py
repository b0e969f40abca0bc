"""Saving and restoring fitted models.

A model path holds versions: each save writes a new, complete model folder
below the path, and loading takes the newest one that finished saving. A
newer save therefore replaces the older model for every reader, while a
failed save leaves the previous model current and nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession


class ModelNotFoundError(FileNotFoundError):
    """No readable model exists at the given path."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


_COMMITTED = "_COMMITTED"


def save_model(model: PipelineModel, path: str, spark: SparkSession | None = None) -> str:
    """Save a fitted pipeline as the newest version below ``path``; return its folder.

    The version counts as saved once its commit marker exists, which is
    written after every stage has been saved.
    """
    spark = spark or SparkSession.getActiveSession()
    version = f"{path.rstrip('/')}/model-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    model.write().save(version)
    jvm, folder, fs = _fs(spark, version)
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, _COMMITTED), False).close()
    return version


def model_versions(spark: SparkSession, path: str) -> list[str]:
    """Completely saved model folders below ``path``, oldest first."""
    jvm, root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("model-"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, _COMMITTED)):
                found.append(p.toString())
    return sorted(found)


def model_exists(spark: SparkSession, path: str) -> bool:
    """True when a completely saved model exists below ``path``."""
    return bool(model_versions(spark, path))


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Restore the newest saved model below ``path``.

    A missing path, or one without a completely saved model, raises
    ``ModelNotFoundError``.
    """
    spark = spark or SparkSession.getActiveSession()
    versions = model_versions(spark, path)
    if not versions:
        raise ModelNotFoundError(f"no saved cluster model at {path!r}")
    try:
        return PipelineModel.load(versions[-1])
    except Exception as err:
        raise ModelNotFoundError(f"cluster model at {path!r} is unreadable: {err}") from err
