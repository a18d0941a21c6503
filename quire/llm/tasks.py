"""Running NumPy code over Arrow batches in Spark tasks, wherever the executors are."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame

import quire

# Texts reach a task's Python in batches of at most so many rows and bytes, which bounds its memory.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000", "spark.sql.execution.arrow.maxBytesPerBatch": "16m"}

_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_library(sc: SparkContext) -> None:
    """Send this package to the executors once per application, so that tasks can import it."""
    folder = os.path.dirname(os.path.abspath(quire.__file__))
    if sc.applicationId in _shipped or not os.path.isdir(folder):
        return
    made = tempfile.TemporaryDirectory(prefix="quire-package-")
    path = os.path.join(made.name, "quire-package.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as package:
        for parent, _, names in os.walk(folder):
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(parent, name)
                    package.write(full, os.path.join("quire", os.path.relpath(full, folder)))
    sc.addPyFile(path)
    _shipped[sc.applicationId] = made


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``df.mapInArrow`` with this package available to the tasks and batches of bounded size."""
    ship_library(df.sparkSession.sparkContext)
    for name, value in BATCH_SETTINGS.items():
        df.sparkSession.conf.set(name, value)

    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(released, schema)
