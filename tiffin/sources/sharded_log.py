"""The stored order log as a stream that keeps one position per shard.

A stream service hands out records shard by shard, each with its own rising
sequence numbers, and a shard may lag behind the others by days.  A single start
time can't describe where such a stream stopped.  This source keeps a sequence
number per shard instead.  Spark saves these positions in the checkpoint with
every batch, and a restarted query goes on from them.

The log is stored with one folder per shard (``write_shards``).  Each trigger
looks at the footers of files it has not seen and reads only the row groups that
hold new sequence numbers.  A shard's new records are cut into ranges of
sequence numbers, so one busy shard is read by many tasks, and copies of a
record meet in the same task.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FORMAT = "sharded_log"
COLUMNS = "shard_id int, sequence_number bigint, partition_key string, arrival_ts timestamp, data binary"
#: Records that one task reads at most, give or take a row group.
TASK_RECORDS = 1_000_000
#: Size of a row group, the least that a task can read.
GROUP_BYTES = 16 << 20


@dataclass
class RowGroup:
    """A part of a file, with the sequence numbers and the number of the records in it."""

    path: str
    place: int
    first: int
    last: int
    records: int


@dataclass
class ShardRange(InputPartition):
    """The records of one shard after ``above``, up to ``last``, and the row groups that may hold them."""

    shard: int
    above: int | None
    last: int
    groups: list[RowGroup]


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path.removeprefix("file:"))


def ranges(shard: int, above: int | None, last: int, groups: list[RowGroup]) -> list[ShardRange]:
    """A shard's new records as ranges that don't overlap, each of about ``TASK_RECORDS`` records."""
    new = sorted((g for g in groups if (above is None or g.last > above) and g.first <= last), key=lambda g: g.last)
    out, records, start = [], 0, above
    for group in new:
        records += group.records
        end = min(group.last, last)
        if (records >= TASK_RECORDS or group is new[-1]) and (start is None or end > start):
            holding = [g for g in new if (start is None or g.last > start) and g.first <= end]
            out.append(ShardRange(shard, start, end, holding))
            records, start = 0, end
    return out


class ShardedLogReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.given = {s: int(n) for s, n in json.loads(options["positions"]).items()} if options.get("positions") else None
        self.files: dict[str, list[RowGroup]] = {}

    def _shards(self) -> dict[str, list[RowGroup]]:
        """The row groups of every shard; only footers of new files are read."""
        system, root = file_system(self.path)
        shards: dict[str, list[RowGroup]] = {}
        for info in system.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)):
            folder = info.path.rsplit("/", 2)[-2]
            if not info.path.endswith(".parquet") or not folder.startswith("shard="):
                continue
            if info.path not in self.files:
                with system.open_input_file(info.path) as file:
                    footer = pq.read_metadata(file)
                column = footer.schema.to_arrow_schema().get_field_index("sequence_number")
                parts = [(i, footer.row_group(i)) for i in range(footer.num_row_groups)]
                limits = [(i, g.column(column).statistics, g.num_rows) for i, g in parts if g.num_rows]
                self.files[info.path] = [RowGroup(info.path, i, s.min, s.max, n) for i, s, n in limits]
            shards.setdefault(folder.removeprefix("shard="), []).extend(self.files[info.path])
        return shards

    def initialOffset(self) -> dict[str, int]:
        return self.given if self.given is not None else self.latestOffset()

    def latestOffset(self) -> dict[str, int]:
        newest = {shard: max(g.last for g in groups) for shard, groups in self._shards().items() if groups}
        # A position may lie ahead of what is stored so far.
        return {s: max(n for n in (newest.get(s), (self.given or {}).get(s)) if n is not None) for s in sorted({*newest, *(self.given or {})})}

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[InputPartition]:
        shards = self._shards()
        return [r for s, last in end.items() if start.get(s) != last for r in ranges(int(s), start.get(s), last, shards.get(s, []))]

    def read(self, partition: ShardRange) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(self.path)
        found = []
        for group in partition.groups:
            with system.open_input_file(group.path) as file:
                rows = pq.ParquetFile(file, coerce_int96_timestamp_unit="us").read_row_group(group.place)
            number = rows.column("sequence_number")
            new = pc.less_equal(number, partition.last)
            if partition.above is not None:
                new = pc.and_(new, pc.greater(number, partition.above))
            found.append(rows.filter(new))
        rows = pa.concat_tables(found).sort_by("sequence_number")
        if not rows.num_rows:
            return
        number = rows.column("sequence_number")
        changes = pc.not_equal(number.slice(1), number.slice(0, len(number) - 1)).combine_chunks()
        rows = rows.filter(pa.concat_arrays([pa.array([True]), changes]))
        types = {"partition_key": pa.string(), "arrival_ts": pa.timestamp("us", "UTC"), "data": pa.binary()}
        columns = [pa.array([partition.shard] * rows.num_rows, pa.int32()), rows.column("sequence_number")]
        columns += [rows.column(name).cast(kind) for name, kind in types.items()]
        yield from pa.table(columns, names=["shard_id", "sequence_number", *types]).to_batches()


class ShardedLog(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return COLUMNS

    def streamReader(self, schema: Any) -> DataSourceStreamReader:
        return ShardedLogReader(dict(self.options))


def write_shards(log: DataFrame, log_dir: str) -> None:
    """Add records to the stored log, in sequence order within each shard's folder."""
    rows = log.select("*", F.col("shard_id").alias("shard")).drop("shard_id").hint("rebalance", "shard")
    ordered = rows.sortWithinPartitions("shard", "sequence_number")
    ordered.write.mode("append").option("parquet.block.size", GROUP_BYTES).partitionBy("shard").parquet(log_dir)


def shard_positions(log: DataFrame, was_read: Column) -> dict[int, int]:
    """The greatest sequence number of each shard among the records that ``was_read`` marks; one entry per shard."""
    return {r[0]: r[1] for r in log.where(was_read).groupBy("shard_id").agg(F.max("sequence_number")).collect()}


def read_shards(spark: SparkSession, log_dir: str, positions: dict[int, int] | None = None) -> DataFrame:
    """The stored log as a stream of raw records, each delivered once.

    On its first start a query reads each shard after its given position, and
    shards without one from their first record.  Without any positions it starts
    after each shard's newest record.  On every later start the checkpoint
    decides, and ``positions`` should stay as they were.  Shards that appear
    later are read from their first record.
    """
    # Spark refuses a source that the active session knows, even for another session.  This one becomes active here.
    spark.createDataFrame([], "shard_id int")
    spark.dataSource.register(ShardedLog)
    reader = spark.readStream.format(FORMAT).option("path", log_dir)
    if positions is not None:
        reader = reader.option("positions", json.dumps({str(s): n for s, n in positions.items()}))
    return reader.load()


cloudpickle.register_pickle_by_value(sys.modules[__name__])
