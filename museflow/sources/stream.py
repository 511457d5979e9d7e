"""Streaming readers for kiosk records: a landing folder of Parquet files or a Kafka topic.

Both yield the declared record schema (msg_id, kafka_partition, kafka_offset,
broker_ts, msg_key, value) from the earliest available record, and never drop
or decode a payload: empty and null values pass through to validation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from museflow import config, schemas


def landed_record_stream(spark: SparkSession, landing_dir: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Records landed as Parquet files in ``landing_dir``, oldest files first.

    ``file_glob`` restricts the files read (for a folder shared with other
    tables); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schemas.RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def kafka_record_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                        username: str | None = None, password: str | None = None,
                        mechanism: str = "PLAIN", protocol: str = "SASL_SSL",
                        max_offsets_per_trigger: int | None = config.STREAM_BATCH_RECORDS,
                        min_offsets_per_trigger: int | None = None,
                        max_trigger_delay: str | None = None) -> DataFrame:
    """Records read from a Kafka topic from the earliest offset, in the record schema.

    ``msg_id`` is derived from the record's position (partition and offset),
    which identifies it within the topic. Batches hold at most
    ``max_offsets_per_trigger`` records (default 100). ``min_offsets_per_trigger`` with
    ``max_trigger_delay`` gives a size-or-time batching rule.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if username is not None:
        jaas = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{username}" password="{password}";'
        )
        reader = (
            reader.option("kafka.security.protocol", protocol)
            .option("kafka.sasl.mechanism", mechanism)
            .option("kafka.sasl.jaas.config", jaas)
        )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_offsets_per_trigger:
        reader = reader.option("minOffsetsPerTrigger", min_offsets_per_trigger)
    if max_trigger_delay:
        reader = reader.option("maxTriggerDelay", max_trigger_delay)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value"),
    )
