"""Binary files in the cluster's shared storage, written and read by tasks."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

from growthlens.sources.tables import storage_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Address of a new folder below the shared folder."""
    folder = f"{storage_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return folder


@contextmanager
def new_file(folder: str, suffix: str):
    """A new file open for writing, with its address.

    Each attempt at a task writes under a name of its own; only files that the
    caller lists in its result count, so a lost or repeated task leaves no half-written input.
    """
    address = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = fs.FileSystem.from_uri(address)
    with store.open_output_stream(path, compression=None) as out:
        yield out, address


def open_file(address: str):
    """A shared file open for reading at any place."""
    store, path = fs.FileSystem.from_uri(address)
    return store.open_input_file(path)


def remove_file(address: str) -> None:
    """Remove a file that the caller made itself with :func:`new_file` and no longer needs."""
    store, path = fs.FileSystem.from_uri(address)
    store.delete_file(path)
