"""Sources and sinks for the streaming jobs, plus replay of archived tables for backfills."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from macroloom.schemas import KeyedTable
from macroloom.sources.folders import Folder
from macroloom.sources.scratch import create_scratch_folder, small_tasks
from macroloom.sources.store import Store

#: Number of micro-batches a store should accumulate before compacting a table.
COMPACT_AFTER = 16

#: A streaming job: takes the input stream and returns a writer for the caller to trigger and start.
Job = Callable[[DataFrame], DataStreamWriter]


def read_inbox(
    inbox: Folder, schema: StructType | str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, regardless of file age."""
    reader = inbox.spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )
    return reader.parquet(inbox.path)


def write_stream_to_store(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Call ``process_batch`` on each batch's new or updated rows, checkpointing in the store."""
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", (store.folder / "checkpoints" / name).path)
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
    )


def upsert_stream_to_table(
    agg_df: DataFrame, store: Store, table: KeyedTable
) -> DataStreamWriter:
    """Upsert the updated groups of a streaming aggregation into a table with the same key."""
    return write_stream_to_store(agg_df, store, table.name, store.table(table).upsert)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    archive_df: DataFrame, split_by: str, job: Job, n_deliveries: int = 3
) -> None:
    """Backfill by replaying an archived table through a job, simulating scheduled runs.

    Rows are hash-partitioned into deliveries on ``split_by``, so they arrive out of order.
    After each delivery, the job resumes from its checkpoint, processes the new files and stops.
    """
    scratch = create_scratch_folder(archive_df.sparkSession, "replay")
    staging = scratch / "waiting"
    inbox = scratch / "inbox"
    deliveries_df = archive_df.selectExpr(
        "*", f"pmod(xxhash64({split_by}), {n_deliveries}) AS delivery"
    )
    with small_tasks(archive_df.sparkSession):
        deliveries_df.write.partitionBy("delivery").parquet(staging.path)
        inbox.create()
        for delivery_id in range(n_deliveries):
            partition = staging / f"delivery={delivery_id}"
            if partition.exists():
                partition.move_to(inbox / str(delivery_id))
                run_available_now(job(read_inbox(inbox, archive_df.schema)))
