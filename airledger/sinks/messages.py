"""Message sink: keyed messages with a correlation header, to a broker topic or to message files.

Each message gets a fresh random ``correlation_id`` header. With broker options the rows go to
the topic through Spark's Kafka sink (which batches per partition); without them they are
appended as Parquet under ``{folder}/{topic}``, a log that the file-stream source reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def with_correlation_header(messages: DataFrame) -> DataFrame:
    """Add ``headers`` = [{key: 'correlation_id', value: <random UUID bytes>}] to every message."""
    header = F.struct(F.lit("correlation_id").alias("key"), F.expr("uuid()").cast("binary").alias("value"))
    return messages.withColumn("headers", F.array(header))


def message_rows(messages: DataFrame, topic: str) -> DataFrame:
    """Broker-shaped rows: binary key and value, headers and the topic name."""
    with_headers = with_correlation_header(messages)
    return with_headers.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "headers",
        F.lit(topic).alias("topic"),
    )


def publish_messages(messages: DataFrame, topic: str, kafka_options: dict | None = None, folder: str | None = None) -> None:
    """Publish ``key``/``value`` rows to ``topic``: via Kafka when options are given, else as files."""
    rows = message_rows(messages, topic)
    if kafka_options:
        rows.write.format("kafka").options(**kafka_options).option("includeHeaders", "true").save()
        return
    if folder is None:
        raise ValueError("give kafka_options or a folder to publish to")
    rows.write.mode("append").parquet(f"{folder.rstrip('/')}/{topic}")
