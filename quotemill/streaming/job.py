"""Base class for streaming jobs: file source, checkpointing and replay of a recorded feed.

Input can arrive arbitrarily late and must still be processed, so a watermark could never safely
evict Spark state. Unbounded state is stored in date-partitioned tables instead, and each
micro-batch appends only its own partial results.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import epoch_seconds
from quotemill.sources.files import FileSystem
from quotemill.sources.inputs import Input
from quotemill.sources.warehouse import Warehouse

# Maximum input size per micro-batch. A backlog is split into separately committed batches.
BATCH_BYTES = 256 * 2**30


class StreamJob(ABC):
    """Updates warehouse tables as a feed's Parquet files arrive in an input directory."""

    name: ClassVar[str]
    feed: ClassVar[Input]
    output_mode: ClassVar[str] = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before ``absorb``. By default, return it unchanged."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        """Process a micro-batch. On restart, Spark may retry the last batch with the same ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, input_dir: str, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint and trigger every ``interval``; if unset, stop once caught up.

        Batch IDs couple the tables to the checkpoint, so it is stored in the same warehouse.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        stream_df = self.feed.read_stream(self.warehouse.spark, input_dir, BATCH_BYTES)
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda df, epoch_id: self.absorb(df, f"{self.name}-{epoch_id}")
            )
            .option(
                "checkpointLocation", f"{self.warehouse.root}/checkpoints/{self.name}"
            )
            .trigger(**trigger)
            .start()
        )

    def replay(self, data_dir: str, num_batches: int = 2) -> DataFrame:
        """Replay the recorded feed in ``data_dir`` through the job and return its output.

        Rows are split into batches by arrival time. The job stops after each batch and resumes
        for the next, simulating periodic runs by a scheduler.
        """
        spark = self.warehouse.spark
        replay_dir = f"{self.warehouse.root}/replay/{self.name}"
        fs = FileSystem(spark, replay_dir)
        raw_df = self.feed.read_raw(spark, data_dir)
        batched_df = raw_df.withColumn(
            "wave", _assign_replay_batch(raw_df, self.feed.arrival, num_batches)
        )
        batched_df.write.partitionBy("wave").parquet(f"{replay_dir}/held")
        for index in range(num_batches):
            if fs.exists(f"{replay_dir}/held/wave={index}"):
                fs.move(
                    f"{replay_dir}/held/wave={index}", f"{replay_dir}/inbox/{index}"
                )
                self.start(f"{replay_dir}/inbox").awaitTermination()
        return self.result()


def _assign_replay_batch(
    df: DataFrame, arrival_column: str, num_batches: int
) -> Column:
    """Assign each row to one of ``num_batches`` equal-width arrival time buckets."""
    arrival_time = epoch_seconds(F.col(arrival_column))
    min_time, max_time = df.agg(F.min(arrival_time), F.max(arrival_time)).first()
    return F.floor(
        (arrival_time - min_time) * num_batches / (F.lit(max_time) - min_time + 1)
    )
