"""Files under names of one's own choice, written and read by Spark tasks.

Spark's own writers name their files themselves, and its readers skip names that begin
with ``_``. This data source writes one file per row (``key``, ``content``) below ``path``,
each by the task that holds the row. A file takes its final name only when it is
complete, so a repeated task or run leaves the same files. ``path`` is a URI that pyarrow
can open, such as ``file:``, ``s3:``, ``gs:`` or ``hdfs:``, and that every executor reaches.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

FORMAT = "named_files"
_FILES = "key string, bytes long, sha256 string"
CHUNK = 1 << 22


def open_root(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, in the spellings that Spark uses; a plain path is local."""
    scheme, colon, rest = uri.partition(":/")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + colon + rest)


@dataclass
class Written(WriterCommitMessage):
    files: int


class NamedFileWriter(DataSourceWriter):
    def __init__(self, root: str):
        self.root = root

    def write(self, rows: Iterator[Row]) -> Written:
        system, root = open_root(self.root)
        files = 0
        for row in rows:
            folder, _, name = f"{root}/{row['key']}".rpartition("/")
            system.create_dir(folder, recursive=True)
            unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
            with system.open_output_stream(unfinished) as out:
                out.write(bytes(row["content"]))
            system.move(unfinished, f"{folder}/{name}")
            files += 1
        return Written(files)


class NamedFiles(DataSource):
    """``df.write.format("named_files").mode("append").save(path)`` for rows of ``key`` and ``content``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("existing files are replaced one by one; use mode('append')")
        return NamedFileWriter(self.options["path"])


def write_named_files(files: DataFrame, root: str) -> None:
    """Write every row of ``files`` (``key``, ``content``) to its file below ``root``."""
    files.sparkSession.dataSource.register(NamedFiles)
    files.select("key", "content").write.format(FORMAT).mode("append").save(root)


def _describe(batches: Iterator[pa.RecordBatch], root_uri: str) -> Iterator[pa.RecordBatch]:
    system, root = open_root(root_uri)
    for batch in batches:
        rows = []
        for folder in batch.column(0).to_pylist():
            for file in system.get_file_info(fs.FileSelector(f"{root}/{folder}", allow_not_found=True)):
                if file.is_file and not file.base_name.startswith("."):
                    digest = hashlib.sha256()
                    with system.open_input_stream(file.path) as data:
                        while part := data.read(CHUNK):
                            digest.update(part)
                    rows.append({"key": f"{folder}/{file.base_name}", "bytes": file.size, "sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.string()), ("bytes", pa.int64()), ("sha256", pa.string())]))


def files_in(folders: DataFrame, root: str) -> DataFrame:
    """``key``, ``bytes`` and ``sha256`` of every file in ``folders`` (one column, keys below ``root``), hidden ones left out."""
    return folders.mapInArrow(lambda rows: _describe(rows, root), _FILES)
