"""Exactly-once streaming ingest of lab results into the bucketed store.

Lab results arrive as a stream of files.  Each micro-batch is turned into lab
events by the same rules as the batch extractor and written to a folder of its own,
which a ledger then names.  Structured Streaming's checkpoint records which
batches are committed and gives a batch that runs again the same input; the ledger
knows it already, so a restart neither skips nor repeats rows.

Appending adds all batches that the store lacks in one scan and one write, however many
came in since the last time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.mimic import mimic_labs
from tidemark.plans import store
from tidemark.sources.tables import conform

CHECKPOINT = "_checkpoints/labs-stream"


def stage_lab_batches(spark: SparkSession, source: str, root: str, num_buckets: int = 256,
                      max_files_per_trigger: int = 1, on_batch: Callable[[int], None] | None = None) -> None:
    """Run the stream until all files now present under ``source`` are staged.

    ``source`` is a folder (or glob) of raw lab Parquet files.  ``on_batch``
    is called after each batch is written, before it is committed.
    """
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.stage_batch(spark, root, "labs", batch_id, mimic_labs(conform(batch, "labevents")), num_buckets)
        if on_batch is not None:
            on_batch(batch_id)

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/{CHECKPOINT}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_labs(spark: SparkSession, source: str, root: str, num_buckets: int = 256, max_files_per_trigger: int = 1,
                on_batch: Callable[[int], None] | None = None, most_runs: int = 1) -> dict:
    """Stage every available batch, then add the batches to the store's labs.

    With ``most_runs`` 1, each bucket that gets rows is put in timeline order anew;
    more make frequent small appends cheaper (see ``store.append_batches``).
    """
    stage_lab_batches(spark, source, root, num_buckets, max_files_per_trigger, on_batch)
    return store.append_batches(spark, root, "labs", num_buckets, most_runs=most_runs)
