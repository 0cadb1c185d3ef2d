"""Intermediate tables and plain files on the cluster's shared folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from casewatch.session import scratch_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and return it as read back.

    This cuts the lineage, so a lost executor costs only the running stage.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder on shared storage, as a URI that tasks open with Arrow's file systems."""
    path = scratch_dir(spark, name)
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, suffix: str):
    """Yield (uri, stream) of a file that no other task attempt writes.

    A retried or speculative task makes a file of its own. Readers open only
    files named in a table that Spark has committed, so leftovers do no harm.
    """
    system, path = _resolve(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{path}/{name}", compression=None) as stream:
        yield f"{folder}/{name}", stream


def open_file(uri: str):
    """A seekable input file."""
    system, path = _resolve(uri)
    return system.open_input_file(path)


def map_array(uri: str, dtype: str) -> np.ndarray:
    """Memory-map a file of numbers: workers on one machine share its pages.

    The shared folder has to be mounted on the workers.
    """
    system, path = _resolve(uri)
    if not isinstance(system, fs.LocalFileSystem):
        raise ValueError(f"cannot memory-map {uri}: the folder is not mounted on the workers")
    if system.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    return np.memmap(path, dtype=dtype, mode="r")
