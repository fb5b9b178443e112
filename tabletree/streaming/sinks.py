"""Exactly-once file output from ``foreachBatch``.

Each attempt at a micro-batch writes its rows to a folder of its own below
``<table>`` and is then recorded by an empty file in ``<table>/_commits``, named
for the epoch and the attempt.  Readers read recorded attempts only, so what an
interrupted attempt left behind never counts, and a replay of a recorded epoch
writes nothing.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

#: Bytes of files that a micro-batch reads. Each batch has a fixed cost, also for every part of the state, so small files go together.
BATCH_BYTES = 4 << 30


def _commits(table: str) -> str:
    return f"{table.rstrip('/')}/_commits"


def recorded(spark: SparkSession, table: str, epoch_id: int | None = None) -> dict[int, str]:
    """The folder that counts for each recorded epoch, or for the one given."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_commits(table)}/{'*' if epoch_id is None else int(epoch_id)}.*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    names = sorted((f.getPath().getName() for f in found or []), reverse=True)
    return {int(name.split(".")[0]): f"{table.rstrip('/')}/epoch-{name}" for name in names}


def write_epoch(df: DataFrame, table: str, epoch_id: int) -> None:
    spark = df.sparkSession
    if recorded(spark, table, epoch_id):
        return
    attempt = f"{int(epoch_id)}.{uuid.uuid4().hex}"
    df.write.parquet(f"{table.rstrip('/')}/epoch-{attempt}")
    commit = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_commits(table)}/{attempt}")
    commit.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(commit, False).close()


def batch_writer(outputs: Mapping[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each named output of a micro-batch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            for table, select in outputs.items():
                write_epoch(select(batch), table, epoch_id)
        finally:
            batch.unpersist()

    return write


def read_output(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """The rows of all recorded epochs."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*(recorded(spark, table).values() or [table]))


def latest_epoch(spark: SparkSession, table: str) -> DataFrame:
    """The output of the newest recorded epoch of a complete-mode stream."""
    epochs = recorded(spark, table)
    return spark.read.parquet(epochs[max(epochs)] if epochs else table)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_path(folder: str, table: str) -> str:
    """A file-stream path for ``<folder>/<table>.parquet``.

    A file stream source reads a folder or a glob; this glob matches only the
    one table (which may be a file or a folder of files) among its siblings.
    """
    return f"{folder.rstrip('/')}/{table}.parque[t]"
