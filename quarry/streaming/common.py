"""Stream sources and run helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.session import scratch_path
from quarry.sources.tables import table_path

# Keeps the state of streaming aggregations on disk rather than in the executors' heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` in ``data_dir``: the part files of the folder ``<name>.parquet``, or
    the single file of that name."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    if located.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(located).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stream's sink and checkpoint, under the shared checkpoint folder."""
    return scratch_path(spark, name)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to finish, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "update", available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
