"""The event topic: reading records and publishing events.

With ``kafka_options`` the topic is a Kafka topic, read through Spark's Kafka source and
written through its sink. Without them it is a folder of record files with the same columns
(key, value, topic, partition, offset, timestamp), which is how tests and replays feed the
jobs; the folder is read as a stream of new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators.codec import encode_events, message_key, message_value
from sessionflow.schema import DEFAULT_TOPIC, MESSAGE_FIELDS, RECORD_SCHEMA
from sessionflow.sources.workspace import path_exists


def read_event_stream(
    spark: SparkSession,
    topic: str = DEFAULT_TOPIC,
    kafka_options: dict[str, str] | None = None,
    path: str | None = None,
    file_pattern: str | None = None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame of raw records; bytes are not decoded.

    ``kafka_options`` are passed through unchanged (``kafka.bootstrap.servers``, security
    protocol, trust store and so on), so the caller decides on transport security. The
    starting position and data-loss tolerance are parameters; a file topic starts at its
    first file.
    """
    if kafka_options is not None:
        reader = (
            spark.readStream.format("kafka")
            .options(**kafka_options)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*RECORD_SCHEMA.names)
    if path is None:
        raise ValueError("give kafka_options or a record folder path")
    if max_offsets_per_trigger:
        raise ValueError("a record folder is read by whole files; max_offsets_per_trigger needs kafka_options")
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(path).select(*RECORD_SCHEMA.names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """A record folder read as a batch."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def partition_of(key_column: str, partitions: int):
    """Topic partition of a key: a hash of the key bytes modulo the partition count."""
    return F.pmod(F.xxhash64(F.col(key_column)), F.lit(partitions)).cast("int")


def publish_events(
    events: DataFrame,
    topic: str = DEFAULT_TOPIC,
    kafka_options: dict[str, str] | None = None,
    path: str | None = None,
    partitions: int = 8,
    order_by: tuple[str, ...] = ("timestamp",),
    extra_columns: tuple[str, ...] = (),
) -> None:
    """Publishes events keyed by user id, in ``order_by`` order (NULL times first).

    Through Kafka, rows are hash-partitioned by key and sorted by ``order_by`` within each
    task, so one task sends all of a key's messages, in order. The producer waits for every
    replica (``acks=all``), retries 3 times and keeps one request in flight so retries cannot
    reorder messages; pass other producer settings in ``kafka_options``.

    A file topic needs no such pinning. Its records are range-partitioned by topic partition
    and ``order_by``, which splits even a single busy user over tasks, and ``offset`` rises in
    that order within each topic partition, from the largest offset already stored.
    """
    messages = events.select(
        message_key().alias("key"), message_value(*MESSAGE_FIELDS).alias("value"), *order_by, *extra_columns
    )
    order = [F.col(c).asc_nulls_first() for c in order_by]
    if kafka_options is not None:
        ordered = messages.repartition("key").sortWithinPartitions(*order)
        producer = {
            "kafka.acks": "all",
            "kafka.retries": "3",
            "kafka.max.in.flight.requests.per.connection": "1",
            **kafka_options,
        }
        ordered.select("key", "value").write.format("kafka").options(**producer).option("topic", topic).save()
        return
    if path is None:
        raise ValueError("give kafka_options or a record folder path")
    spark = events.sparkSession
    place = [F.col("partition"), *order, F.xxhash64("key", "value")]
    stored = read_records(spark, path).agg(F.max("offset")).first()[0] if path_exists(spark, path) else None
    records = (
        messages.withColumn("partition", partition_of("key", partitions))
        .repartitionByRange(*place)
        .sortWithinPartitions(*place)
        .withColumn("offset", F.monotonically_increasing_id() + (0 if stored is None else stored + 1))
        .withColumn("topic", F.lit(topic))
        .withColumn("timestamp", F.current_timestamp())
        .select(*RECORD_SCHEMA.names, *extra_columns)
    )
    records.write.mode("append").parquet(path)


__all__ = ["encode_events", "publish_events", "read_event_stream", "read_records"]
