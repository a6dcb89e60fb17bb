"""Helpers for reading raw sources as streams and starting streaming queries."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.raw import is_csv, read_source
from tillwatch.sources.schemas import Source
from tillwatch.sources.store import TableStore

REPLAY_BATCHES = 3
SMALL_STATE_PARTITIONS = 4


def read_file_stream(
    spark: SparkSession, path: str, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` using the source's declared schema."""
    reader = spark.readStream.schema(source.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def replay_as_stream(
    spark: SparkSession,
    path: str,
    source: Source,
    num_batches: int = REPLAY_BATCHES,
    line_breaks: bool = False,
) -> DataFrame:
    """Replay a stored source in roughly ``num_batches`` micro-batches to backfill a new live table.

    File streams consume whole files. A Parquet directory with enough files and matching column types is read
    in place; any other source is first split into multiple files in the shared scratch directory.
    """
    df = read_source(spark, path, source, line_breaks).select(*source.columns)
    input_files = df.inputFiles()
    is_streamable = len(input_files) >= num_batches and not is_csv(path)
    if not (is_streamable and set(df.dtypes) <= set(spark.read.parquet(path).dtypes)):
        path = TableStore(spark).path(source.name)
        batch_size = math.ceil(df.count() / num_batches)
        # A row group is read by a single task, so write enough row groups per file to use all cores.
        rows_per_group = max(
            batch_size // spark.sparkContext.defaultParallelism, 10_000
        )
        df.write.options(
            **{
                "maxRecordsPerFile": batch_size,
                "parquet.block.row.count.limit": rows_per_group,
            }
        ).parquet(path)
        input_files = spark.read.schema(source.schema).parquet(path).inputFiles()
    return read_file_stream(
        spark, path, source, math.ceil(len(input_files) / num_batches)
    )


def with_small_state_partitions(stream_df: DataFrame) -> DataFrame:
    """Return the stream in a separate session that caps the number of state partitions.

    A query fixes its shuffle partition count on first start and writes one state file per partition per
    micro-batch. A count tuned for sales data is far too high for a few thousand rows of state.
    """
    shared_session = stream_df.sparkSession
    stream_session = shared_session.newSession()
    for key, value in (
        shared_session.conf.getAll.items() - stream_session.conf.getAll.items()
    ):
        stream_session.conf.set(key, value)
    stream_session.conf.set(
        "spark.sql.shuffle.partitions",
        min(get_shuffle_partitions(shared_session), SMALL_STATE_PARTITIONS),
    )
    view_name = f"tillwatch_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return stream_session.table(
            f"{shared_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view_name)


def start(
    writer: DataStreamWriter, store: TableStore, table_name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointing next to its output table so it can resume after a restart.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", store.claim(f"{table_name}_checkpoint")
    ).start()
