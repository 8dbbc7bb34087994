"""Executor-side code for the bucket source: listing folders and fetching files.

This module imports nothing from the rest of the package, so it can be serialized with the task.
"""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem

_ENTRY_SCHEMA = pa.schema([("object_name", pa.string()), ("is_folder", pa.bool_())])
_OBJECT_SCHEMA = pa.schema(
    [
        ("object_name", pa.string()),
        ("updated_at", pa.timestamp("us", "UTC")),
        ("content", pa.binary()),
    ]
)

_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 500
# Fetching small files is I/O-bound, so they are fetched concurrently.
_MAX_CONNECTIONS = 16


def list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each folder's direct children. Names are relative to ``root``, and folder names end in a slash."""
    store, base = _resolve_filesystem(root)
    entries = (
        {"object_name": folder + name + "/" * is_folder, "is_folder": is_folder}
        for batch in batches
        for folder in batch["object_name"].to_pylist()
        for name, is_folder in _list_children(store, base + folder)
    )
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def fetch_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch the content and modification time of each file. An unreadable file fails the task."""
    fetch = partial(_fetch, *_resolve_filesystem(root))
    with ThreadPoolExecutor(_MAX_CONNECTIONS) as pool:
        for batch in batches:
            for offset in range(0, len(batch), _FILES_PER_BATCH):
                names = batch["object_name"].slice(offset, _FILES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(fetch, names)), _OBJECT_SCHEMA
                )


def _resolve_filesystem(root: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop URI to a file system and a base path with a trailing slash."""
    scheme, _, rest = root.partition(":")
    if scheme == "file":
        return LocalFileSystem(), f"{rest.rstrip('/')}/"
    authority, _, path = rest.lstrip("/").partition("/")
    store, store_root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return store, f"{store_root.rstrip('/')}/{path}".rstrip("/") + "/"


def _list_children(store: FileSystem, folder: str) -> Iterator[tuple[str, bool]]:
    if store.get_file_info(folder).type != FileType.Directory:
        return
    if isinstance(store, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from ((entry.name, entry.is_dir()) for entry in entries)
    else:
        yield from (
            (info.base_name, not info.is_file)
            for info in store.get_file_info(FileSelector(folder))
        )


def _fetch(store: FileSystem, base: str, name: str) -> dict:
    with store.open_input_stream(base + name, compression=None) as file:
        return {
            "object_name": name,
            "updated_at": store.get_file_info(base + name).mtime,
            "content": file.read(),
        }
