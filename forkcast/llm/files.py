"""Named arrays in files of the cluster's shared folder, read back by memory mapping where the folder allows it.

Also the removal of shuffle files that no later query reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_used_once(spark: SparkSession) -> Iterator[None]:
    """Queries made inside leave no shuffle files behind once they end. Each of their DataFrames should run only once."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """A stream to write to, whose content gets the given name only when it is complete.

    A task that runs twice replaces its file with an equal one.
    """
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rsplit("/", 1)[0])
    unfinished = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as stream:
        yield stream
    store.move(unfinished, path)


def open_file(uri: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(uri)
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def exists(uri: str) -> bool:
    store, path = fs.FileSystem.from_uri(uri)
    return store.get_file_info(path).type == fs.FileType.File


def save_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    columns = [pa.array([memoryview(np.ascontiguousarray(a)).cast("B")], pa.large_binary()) for a in arrays.values()]
    schema = pa.schema([pa.field(n, pa.large_binary(), metadata={"type": a.dtype.str}) for n, a in arrays.items()])
    with new_file(uri) as stream, pa.ipc.new_file(stream, schema) as writer:
        writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=schema))


def load_arrays(uri: str) -> dict[str, np.ndarray]:
    batch = pa.ipc.open_file(open_file(uri)).get_batch(0)
    return {
        f.name: np.frombuffer(column[0].as_buffer(), f.metadata[b"type"].decode())
        for f, column in zip(batch.schema, batch.columns)
    }
