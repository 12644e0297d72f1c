"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortrisk.sources.batches import BucketedTable


class StreamJob(ABC):
    """A streaming job that maintains output tables under one folder.

    Spark checkpoints to the same folder and replays at most the last micro-batch on restart.
    Table writes are idempotent per micro-batch, which gives exactly-once semantics. No watermark
    is set: reports can be amended years later, so late data must never be dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all data stored so far."""

    def start(self, df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the stream, with a trigger such as ``processingTime="1 minute"``."""
        return (
            self.prepare(df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, df: DataFrame) -> DataFrame:
        """Process all rows that have arrived since the last run, stop, and return the result."""
        self.start(df, availableNow=True).awaitTermination()
        return self.result()


class AggregatingJob(StreamJob):
    """A streaming aggregation that upserts updated groups into a single table."""

    output_mode = "update"
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BucketedTable(spark, f"{folder}/table", self.schema, self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.holds(batch_id):
            # Spark only commits state when a batch is consumed, so consume replayed batches too.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.add(batch_id, batch_df)
