"""Tables and binary files of one run, in the folder that all executors share.

Binary files are opened with pyarrow, on any file system that it knows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cadenza.sources.store import checkpoint_base, new_run_folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's files, under the shared folder of the session."""
    folder = new_run_folder(checkpoint_base(spark), name)
    # pyarrow wants file:///a for what Hadoop calls file:/a.
    return folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and folder[6:7] != "/" else folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read back.

    This cuts the lineage, so a lost executor costs no earlier work, and Spark
    then plans with the table's true size.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class NewFile:
    """A new file in ``folder`` that counts its bytes.  A repeated task gets another name."""

    def __init__(self, folder: str, suffix: str):
        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        self.name = uuid.uuid4().hex + suffix
        self.stream = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.size = 0

    def write(self, data: bytes) -> int:
        """Append ``data`` and return the place where it begins."""
        self.stream.write(data)
        self.size += len(data)
        return self.size - len(data)

    def close(self) -> None:
        self.stream.close()


class RangeReader:
    """Reads byte ranges of files in one folder; the file read last stays open."""

    def __init__(self, folder: str):
        from pyarrow import fs

        self.system, self.path = fs.FileSystem.from_uri(folder)
        self.name, self.file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            if self.file is not None:
                self.file.close()
            self.name, self.file = name, self.system.open_input_file(f"{self.path}/{name}")
        data = self.file.read_at(length, offset)
        if len(data) != length:
            raise OSError(f"{name}: {len(data)} of {length} bytes at {offset}")
        return data
