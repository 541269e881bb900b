"""Publishing rows to a topic, one message per row.

Delivery is at least once: a rerun publishes the messages again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.topics import Topic


def publish(messages: DataFrame, topic: Topic) -> None:
    """Write ``messages`` (a ``value`` column, string or binary, and an
    optional ``key`` and ``headers``) to ``topic``.  Keyless rows get a null key."""
    key = messages["key"].cast("binary") if "key" in messages.columns else F.lit(None).cast("binary")
    headers = [c for c in messages.columns if c == "headers"]
    records = messages.select(key.alias("key"), messages["value"].cast("binary").alias("value"), *headers)
    if topic.is_kafka:
        records.write.format("kafka").option("topic", topic.name).options(**topic.options).save()
        return
    records.withColumn("topic", F.lit(topic.name)).write.mode("append").format(topic.fmt).save(topic.path)
