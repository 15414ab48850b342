"""Feather (Arrow IPC) files as a Spark source: ``spark.read.format("feather")``.

A file is a list of record batches, and a partition is a range of them, so a large file is read by many tasks.
Every row carries its file and its position in it, by which the rows of two files can be paired."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

POSITION = ("file_path", "row_index")
BATCHES = 16  # of a file in one partition; Feather writers put some ten thousand rows in a batch


@dataclass
class BatchRange(InputPartition):
    path: str
    first: int
    end: int


def _lengths(source, batches: int) -> list[int]:
    """Rows of the first ``batches`` record batches; only their first column is read."""
    narrow = ipc.open_file(source, options=ipc.IpcReadOptions(included_fields=[0]))
    return [narrow.get_batch(i).num_rows for i in range(batches)]


class FeatherReader(DataSourceReader):
    def __init__(self, root: str, paths: list[str], schema: StructType):
        self.root, self.paths, self.schema = root, paths, schema

    def partitions(self) -> list[BatchRange]:
        store, _ = fs.FileSystem.from_uri(self.root)
        out = []
        for path in self.paths:
            with store.open_input_file(path) as source:
                count = ipc.open_file(source).num_record_batches
            out += [BatchRange(path, i, min(i + BATCHES, count)) for i in range(0, count, BATCHES)]
        return out or [BatchRange("", 0, 0)]

    def read(self, partition: BatchRange) -> Iterator[pa.RecordBatch]:
        if partition.first == partition.end:
            return
        store, _ = fs.FileSystem.from_uri(self.root)
        with store.open_input_file(partition.path) as source:
            at = sum(_lengths(source, partition.first))
            table = ipc.open_file(source)
            for i in range(partition.first, partition.end):
                batch = table.get_batch(i)
                place = {POSITION[0]: pa.array([partition.path] * batch.num_rows, pa.string()),
                         POSITION[1]: pa.array(range(at, at + batch.num_rows), pa.int64())}
                at += batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [place[n] if n in place else batch.column(n) for n in self.schema.names], self.schema.names)


class FeatherSource(DataSource):
    """Options: ``root``, a location whose file system holds the files, and ``paths``, a JSON list of them as that
    file system names them.  The first file's columns are those of all."""

    @classmethod
    def name(cls) -> str:
        return "feather"

    def _paths(self) -> list[str]:
        return json.loads(self.options["paths"])

    def schema(self) -> StructType:
        store, _ = fs.FileSystem.from_uri(self.options["root"])
        with store.open_input_file(self._paths()[0]) as source:
            found = from_arrow_schema(ipc.open_file(source).schema.remove_metadata())
        return found.add(POSITION[0], StringType()).add(POSITION[1], LongType())

    def reader(self, schema: StructType) -> FeatherReader:
        return FeatherReader(self.options["root"], self._paths(), schema)


def read_feather(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """The rows of all files, with ``file_path`` and ``row_index`` (from 0)."""
    spark.dataSource.register(FeatherSource)
    return spark.read.format("feather").option("root", root).option("paths", json.dumps(paths)).load()


def feather_lengths(spark: SparkSession, root: str, paths: list[str]) -> dict[str, int]:
    """Number of rows of every file, counted on the executors."""

    def run(batches):
        store, _ = fs.FileSystem.from_uri(root)
        for batch in batches:
            names, sizes = batch.column(0).to_pylist(), []
            for path in names:
                with store.open_input_file(path) as source:
                    sizes.append(sum(_lengths(source, ipc.open_file(source).num_record_batches)))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sizes, pa.int64())], ["path", "n"])

    files = spark.createDataFrame([(p,) for p in paths], "path string")
    return {r.path: r.n for r in files.mapInArrow(run, "path string, n long").collect()}
