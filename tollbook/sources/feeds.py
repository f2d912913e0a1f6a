"""Readers for the input feeds, stored as one Parquet table per feed in a common folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tollbook.rules import SOURCE_SYSTEMS
from tollbook.schemas import FEED_SCHEMAS


def file_stream_reader(
    spark: SparkSession, max_batch_bytes: int = 0
) -> DataStreamReader:
    """Create a recursive file stream reader. Without a size limit, each micro-batch reads all pending files."""
    # By default Spark ignores files more than a week older than the newest, which could drop late deliveries.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


@dataclass(frozen=True)
class FeedReader:
    """Reads ``<folder>/<feed>.parquet``, a file or a folder of files, with the feed's declared schema."""

    spark: SparkSession
    folder: str

    def read(self, feed: str) -> DataFrame:
        """Read all rows of a feed."""
        return self.spark.read.schema(FEED_SCHEMAS[feed]).parquet(
            f"{self.folder}/{feed}.parquet"
        )

    def stream(self, feed: str, max_batch_bytes: int = 0) -> DataFrame:
        """Stream a feed as its files arrive. The feed must be a folder."""
        return (
            file_stream_reader(self.spark, max_batch_bytes)
            .schema(FEED_SCHEMAS[feed])
            .parquet(f"{self.folder}/{feed}.parquet")
        )

    def subscribers(self) -> dict[str, DataFrame]:
        """Return the subscriber feeds, keyed by source system name."""
        return {source.name: self.read(source.feed) for source in SOURCE_SYSTEMS}
