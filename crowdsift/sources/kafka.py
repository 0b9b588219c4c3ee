"""Kafka source and sink. Spark's ``spark-sql-kafka`` package must be on the classpath."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, struct, to_json

from crowdsift.sources.store import FORMAT_OPTIONS

_OFFSET_BITS = 48


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``msg_id``, ``received_at`` and ``payload``. Keys are ignored."""
    msg_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
    return records.select(
        msg_id.alias("msg_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(df: DataFrame) -> DataFrame:
    """Serialize rows as JSON records, keyed by session to keep its revisions in order."""
    value = to_json(struct("*"), FORMAT_OPTIONS["json"])
    return df.select(col("session_id").alias("key"), value.alias("value"))


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster and the topics used by live detection."""

    servers: str
    request_topic: str = "cdn-logs"
    decision_topic: str = "decisions"
    audit_topic: str = "audit-log"

    def messages(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read a topic as a stream of messages, starting from the earliest offset."""
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        return from_kafka_records(
            reader.load(subscribe=topic, startingOffsets="earliest")
        )

    def publish(self, df: DataFrame, topic: str) -> None:
        """Write rows to a topic. Delivery is at-least-once, since a retry resends them."""
        writer = to_kafka_records(df).write.option(
            "kafka.bootstrap.servers", self.servers
        )
        writer.save(format="kafka", topic=topic)


def create_broker(servers: str | None) -> Broker | None:
    """Create a broker with the default topics, or return ``None`` if no servers are given."""
    return Broker(servers) if servers else None
