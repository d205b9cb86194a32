"""Kafka source for raw topics. Requires the spark-sql-kafka package on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.times import utc_day

MAX_PARTITIONS = 65_536


def topic_stream(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a topic's lines from the earliest offset, passing `options` to the Kafka source."""
    defaults = {"kafka.bootstrap.servers": servers, "startingOffsets": "earliest"}
    reader = spark.readStream.format("kafka").options(
        subscribe=topic, **(defaults | options)
    )
    return lines_from_records(reader.load())


def lines_from_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to lines. seq is unique per topic and increases within a partition."""
    return records_df.select(
        (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("seq"),
        utc_day(F.unix_seconds("timestamp")).alias("dt"),
        F.col("topic").alias("feed"),
        F.col("value").cast("string").alias("line"),
    )
