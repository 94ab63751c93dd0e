"""JSON message payloads and their delivery (Kafka topic or text folder).

Each row becomes one message: ``value`` is a UTF-8 JSON object of the row with
null fields kept, ``topic`` the destination. Executors write the messages; no
row passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AIRLINE_TOPIC = "airline-dimension"


def json_messages(df: DataFrame, topic: str, columns: list[str] | None = None) -> DataFrame:
    """One ``(topic, value)`` row per input row; ``value`` is the row as a JSON object."""
    cols = columns or df.columns
    value = F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]), {"ignoreNullFields": "false"})
    return df.select(F.lit(topic).alias("topic"), value.alias("value"))


def publish_kafka(messages: DataFrame, bootstrap_servers: str, options: dict | None = None) -> None:
    """Send ``(topic, value)`` rows to Kafka (needs the spark-sql-kafka package)."""
    writer = messages.select("topic", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def publish_text(messages: DataFrame, folder: str) -> None:
    """Append message values as text lines under ``folder/<topic>``, for use without a broker."""
    (
        messages.select("topic", "value")
        .write.mode("append")
        .partitionBy("topic")
        .text(folder)
    )


def read_published_text(spark: SparkSession, folder: str) -> DataFrame:
    """Messages written by ``publish_text``, one ``(topic, value)`` row per message."""
    return spark.read.text(folder).select("topic", "value")
