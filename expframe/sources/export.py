"""Query results from external databases, exported as Arrow IPC file sets or tables.

``read_sql`` runs a query on a database through JDBC, in parallel when a
numeric partition column and its bounds are given; user and password come
from environment variables whose *names* are parameters, so credentials
never appear in job configuration. ``export_result`` writes the result as
an Arrow IPC file set (one file per task, through a Python data source with
a commit step) or as a Parquet table; executors write, nothing is collected.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

from expframe.session import ship_package

OUTPUT_TYPES = ("arrow", "table")


def credentials(user_env: str, password_env: str) -> tuple[str, str]:
    """Read user and password from the named environment variables; a missing one is an error."""
    missing = [name for name in (user_env, password_env) if name not in os.environ]
    if missing:
        raise KeyError(f"credential variables not set: {', '.join(missing)}")
    return os.environ[user_env], os.environ[password_env]


def read_sql(spark: SparkSession, url: str, query: str, user_env: str, password_env: str,
             partition_column: str | None = None, lower_bound: int | None = None,
             upper_bound: int | None = None, num_partitions: int | None = None,
             driver: str | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Run ``query`` on the database at ``url`` and return the result as a DataFrame.

    With ``partition_column`` (numeric, date or timestamp) and bounds, Spark
    issues ``num_partitions`` range queries in parallel. The query is wrapped
    as a derived table because JDBC does not accept ``query`` together with
    a partition column.
    """
    user, password = credentials(user_env, password_env)
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
              .option("user", user).option("password", password).option("fetchsize", fetch_size))
    if driver:
        reader = reader.option("driver", driver)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


@dataclass
class _Written(WriterCommitMessage):
    temp: str | None
    final: str | None


def _fs(path: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))


class _ArrowIpcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, overwrite: bool):
        self.path = path
        self.overwrite = overwrite
        self.run = uuid.uuid4().hex[:12]

    def write(self, iterator):
        import pyarrow.ipc as ipc
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        filesystem, root = _fs(self.path)
        temp = f"{root}/_temporary/{self.run}/part-{part:05d}-{attempt}.arrow"
        filesystem.create_dir(f"{root}/_temporary/{self.run}", recursive=True)
        writer = None
        with filesystem.open_output_stream(temp) as out:
            for batch in iterator:
                if writer is None:
                    writer = ipc.new_file(out, batch.schema)
                writer.write_batch(batch)
            if writer is not None:
                writer.close()
        if writer is None:
            filesystem.delete_file(temp)
            return _Written(None, None)
        return _Written(temp, f"{root}/part-{part:05d}-{self.run}.arrow")

    def commit(self, messages):
        filesystem, root = _fs(self.path)
        for m in messages:
            if m is not None and m.temp:
                filesystem.move(m.temp, m.final)
        filesystem.delete_dir(f"{root}/_temporary/{self.run}")

    def abort(self, messages):
        filesystem, root = _fs(self.path)
        filesystem.delete_dir(f"{root}/_temporary/{self.run}")


class _ArrowIpcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self):
        from pyarrow import fs
        filesystem, root = _fs(self.path)
        infos = filesystem.get_file_info(fs.FileSelector(root, recursive=False))
        files = sorted(i.path for i in infos if i.is_file and i.path.endswith(".arrow"))
        return [InputPartition(f) for f in files]

    def read(self, partition):
        import pyarrow.ipc as ipc
        if partition is None:  # an export without rows has no files
            return
        filesystem, _ = _fs(self.path)
        with filesystem.open_input_file(partition.value) as f:
            reader = ipc.open_file(f)
            for i in range(reader.num_record_batches):
                yield reader.get_batch(i)


class ArrowIpcDataSource(DataSource):
    """``format("arrow_ipc")``: a folder of Arrow IPC files, one per writing task."""

    @classmethod
    def name(cls) -> str:
        return "arrow_ipc"

    def schema(self):
        import pyarrow.ipc as ipc
        from pyspark.sql.pandas.types import from_arrow_schema
        path = self.options["path"]
        parts = _ArrowIpcReader(path).partitions()
        if not parts:
            raise FileNotFoundError(f"no Arrow IPC files in {path}")
        filesystem, _ = _fs(path)
        with filesystem.open_input_file(parts[0].value) as f:
            return from_arrow_schema(ipc.open_file(f).schema)

    def writer(self, schema, overwrite: bool):
        return _ArrowIpcWriter(self.options["path"], overwrite)

    def reader(self, schema):
        return _ArrowIpcReader(self.options["path"])


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(ArrowIpcDataSource)


def write_arrow_ipc(df: DataFrame, path: str) -> None:
    """Write ``df`` as an Arrow IPC file set into ``path`` (a new folder)."""
    register(df.sparkSession)
    df.write.format("arrow_ipc").mode("append").save(path)


def read_arrow_ipc(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    register(spark)
    reader = spark.read.format("arrow_ipc")
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def _exports(path: str) -> list[str]:
    """The complete exports below ``path``, oldest first."""
    from pyarrow import fs
    filesystem, root = _fs(path)
    found = filesystem.get_file_info(fs.FileSelector(root, recursive=False, allow_not_found=True))
    return sorted(i.base_name for i in found if i.base_name.startswith("export-"))


def publish_arrow_ipc(df: DataFrame, path: str) -> str:
    """Export ``df`` as Arrow IPC files in place of what ``path`` held before; returns their folder.

    Every export gets a folder of its own, ``export-<number>``, that appears when all its files are
    there. The one with the highest number is valid, so tools that still read an earlier one are not
    disturbed and nothing of theirs is deleted.
    """
    number = max([int(name.removeprefix("export-")) for name in _exports(path)], default=0) + 1
    staged = f"{path}/_staged-{uuid.uuid4().hex[:12]}"
    write_arrow_ipc(df, staged)
    filesystem, root = _fs(path)
    final = f"export-{number:08d}"
    filesystem.create_dir(_fs(staged)[1], recursive=True)
    filesystem.move(_fs(staged)[1], f"{root}/{final}")
    return f"{path}/{final}"


def read_published_arrow_ipc(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The rows of the latest export below ``path``, from its files alone."""
    exports = _exports(path)
    if not exports:
        raise FileNotFoundError(f"no export in {path}")
    return read_arrow_ipc(spark, f"{path}/{exports[-1]}", schema)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Publish ``df`` as a Parquet table at ``path``, optionally partitioned."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def export_result(df: DataFrame, output_type: str, path: str) -> None:
    """Export as ``arrow`` (IPC file set) or ``table`` (Parquet); any other type writes nothing."""
    if output_type not in OUTPUT_TYPES:
        raise ValueError(f"unknown output type {output_type!r}; expected one of {OUTPUT_TYPES}")
    if output_type == "arrow":
        write_arrow_ipc(df, path)
    else:
        write_table(df, path)
