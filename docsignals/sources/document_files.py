"""A Spark data source that writes one named file for each row.

Executors write to a staging folder beside the results and move each finished file into
place. A file so appears whole or not at all, and a task that runs again replaces its own files
by equal ones. The staging folder goes when the job ends, in success or failure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType


def _open_store(root: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", root))


class DocumentFiles(DataSource):
    """``df.write.format("document_files").save(root)`` for columns doc_type, file_name and content."""

    @classmethod
    def name(cls) -> str:
        return "document_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("document files are only added or replaced one by one: use mode 'append'")
        return _Writer(self.options["path"])


class _Writer(DataSourceWriter):
    def __init__(self, root: str) -> None:
        self.root = root
        self.staging = f"_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        store, root = _open_store(self.root)
        attempt = f"{root}/{self.staging}/{uuid.uuid4().hex}"
        store.create_dir(attempt)
        folders = set()
        for doc_type, file_name, content in iterator:
            if not doc_type or not file_name or "/" in doc_type + file_name or {doc_type, file_name} & {".", ".."}:
                raise ValueError(f"not a file name: {doc_type!r}, {file_name!r}")
            if doc_type not in folders:
                store.create_dir(f"{root}/{doc_type}")
                folders.add(doc_type)
            with store.open_output_stream(f"{attempt}/part") as out:
                out.write(bytes(content or b""))
            store.move(f"{attempt}/part", f"{root}/{doc_type}/{file_name}")
        return WriterCommitMessage()

    def _clean(self) -> None:
        store, root = _open_store(self.root)
        if store.get_file_info(f"{root}/{self.staging}").type == FileType.Directory:
            store.delete_dir(f"{root}/{self.staging}")

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self._clean()

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self._clean()
