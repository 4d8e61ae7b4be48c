"""Read extracts as streams and configure sinks for the jobs that consume them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from policyloom.sources.extracts import normalise
from policyloom.sources.schemas import EXTRACTS, build_schema_ddl
from policyloom.sources.tables import KeyedTable


def read_feed(
    spark: SparkSession, landing_dir: str, extract: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an extract's Parquet files from `landing_dir` with its declared schema, reading empty strings as null."""
    reader = spark.readStream.schema(build_schema_ddl(EXTRACTS[extract])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return normalise(reader.parquet(landing_dir), EXTRACTS[extract])


@dataclass(frozen=True)
class Destination:
    """The output table and checkpoint location of a streaming job. Restarting with the same folder resumes it.

    Without a trigger `interval` such as "5 minutes", the job processes the available files and stops. A batch
    reads only the buckets containing its keys, so set `buckets` to about one per gigabyte of expected table size.
    """

    folder: str
    interval: str | None = None
    buckets: int = 8

    @property
    def table_dir(self) -> str:
        return f"{self.folder}/table"

    def keyed_table(
        self, spark: SparkSession, keys: Sequence[str], name: str = "table"
    ) -> KeyedTable:
        return KeyedTable(spark, f"{self.folder}/{name}", keys, self.buckets)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        ).trigger(**trigger)
