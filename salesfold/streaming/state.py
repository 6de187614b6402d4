"""Versioned store folders written by a streaming job, one version per micro-batch.

Micro-batch ``n`` reads the committed versions before ``n`` and writes
version ``n``.  Every attempt at a batch has a folder of its own, which counts
only once its commit marker is written, after all of its tables; a batch that
is committed is not applied again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from salesfold.plans.replay import COMMIT_MARKER
from salesfold.sources.store import path_exists

VERSION_PREFIX = "v="


def new_version_dir(state_dir: str, batch_id: int) -> str:
    """A folder for one attempt at a batch."""
    return os.path.join(state_dir, f"{VERSION_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:12]}")


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


exists = path_exists


def committed_versions(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """The folder of each committed version under ``state_dir`` by its batch id, ascending."""
    fs, jpath = _fs(spark, state_dir)
    if not fs.exists(jpath):
        return {}
    out = {}
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if name.startswith(VERSION_PREFIX) and exists(spark, os.path.join(state_dir, name, COMMIT_MARKER)):
            out[int(name[len(VERSION_PREFIX):].split("-")[0])] = os.path.join(state_dir, name)
    return dict(sorted(out.items()))
