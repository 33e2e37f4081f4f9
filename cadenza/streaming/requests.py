"""Parsing and routing of recommendation request messages.

The same column logic serves a batch read of the log and a stream; the
stream form drops redelivered messages with bounded state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import SEP

#: Request topics and the kind of query each one asks for.
TOPIC_KINDS = {
    "ExistingUserRecoRequest": "existing",
    "ColdStartRecoRequest": "cold_start",
    "ArtistforArtistRecoRequest": "similar",
    "SongRecoRequest": "songs",
}

PARSED_COLUMNS = ["msg_offset", "request_id", "topic", "user_id", "items",
                  "sent_at", "logged_at"]


def parse_messages(messages: DataFrame) -> DataFrame:
    """One user and item list per message.

    A keyed message names the user in its key and items in its value; a raw
    client message starts its value with the user.  Existing-user requests
    carry no items.  Order, repeats and spelling are kept.
    """
    messages = messages.select("*", F.split(F.col("msg_value"), SEP, -1).alias("_fields"))
    fields = F.col("_fields")
    keyed = F.col("msg_key").isNotNull()
    user = F.when(keyed, F.col("msg_key")).otherwise(F.get(fields, 0))
    items = F.when(keyed, fields).otherwise(F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))))
    items = F.when(F.col("topic") == "ExistingUserRecoRequest",
                   F.array().cast("array<string>")).otherwise(items)
    return messages.select("msg_offset", "request_id", "topic", user.alias("user_id"),
                           items.alias("items"), "sent_at", "logged_at")


def parse_request_log(messages: DataFrame) -> DataFrame:
    """Batch form: one row per distinct message offset."""
    return parse_messages(messages.dropDuplicates(["msg_offset"]))


def parse_request_stream(messages: DataFrame, lateness: str = "4 hours") -> DataFrame:
    """Stream form: redelivered messages (same offset, same row) are dropped
    with state kept only for the allowed lateness of ``logged_at``."""
    deduped = (messages.withWatermark("logged_at", lateness)
               .dropDuplicatesWithinWatermark(["msg_offset"]))
    return parse_messages(deduped)


def kind_of(topic):
    expr = None
    for t, k in TOPIC_KINDS.items():
        expr = F.when(topic == t, F.lit(k)) if expr is None else expr.when(topic == t, F.lit(k))
    return expr


def route_requests(parsed: DataFrame) -> DataFrame:
    """Give each request its kind; unknown topics get kind null and reason
    ``unknown_topic``.  A bad request never stops the others."""
    kind = kind_of(F.col("topic"))
    return parsed.select(
        "*", kind.alias("kind"),
        F.when(kind.isNull(), F.lit("unknown_topic")).alias("reject_reason"))


#: Offsets restart in every topic and partition, so a message id packs all
#: three; it allows this many partitions and 2^48 records in each.
MAX_PARTITIONS = 8192


def message_id(topic: Column, partition: Column, offset: Column) -> Column:
    """One id per record, rising with the offset."""
    place = F.when(partition < MAX_PARTITIONS, partition).otherwise(
        F.raise_error(F.lit(f"more than {MAX_PARTITIONS} partitions")))
    number = F.array_position(F.array(*map(F.lit, TOPIC_KINDS)), topic) - 1
    return (offset.cast("long") * MAX_PARTITIONS + place) * len(TOPIC_KINDS) + number


def record_position(msg_id: Column) -> tuple[Column, Column]:
    """``partition`` and ``offset`` of a message id."""
    both = F.shiftright(msg_id, 2)
    return ((both % MAX_PARTITIONS).cast("int").alias("partition"),
            F.shiftright(both, 13).alias("offset"))


def requests_from_records(records: DataFrame) -> DataFrame:
    """Broker records of the request topics with the columns of the request
    log: the record key is the user, the value the items, the ``request_id``
    header the client request id."""
    header = F.filter("headers", lambda h: h["key"] == "request_id")
    return records.where(F.col("topic").isin(*TOPIC_KINDS)).select(
        message_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("msg_offset"), "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.get(header, 0)["value"].cast("string").alias("request_id"),
        F.col("timestamp").alias("sent_at"), F.col("timestamp").alias("logged_at"))


def read_kafka_records(spark, bootstrap_servers: str, starting_offsets: str = "latest") -> DataFrame:
    """The request topics of a Kafka cluster as one stream of records.  Needs
    the Kafka connector on the classpath."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(TOPIC_KINDS))
            .option("startingOffsets", starting_offsets)
            .option("includeHeaders", "true").load())


def kafka_response_records(responses):
    """Response rows as Kafka records: key = user, value = items, the
    request id as a header; write them with ``format('kafka')``, which is
    at-least-once."""
    return responses.select(
        "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value"),
        F.array(F.struct(F.lit("request_id").alias("key"),
                         F.col("request_id").cast("binary").alias("value"))).alias("headers"))
