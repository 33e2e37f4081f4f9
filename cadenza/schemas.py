"""Explicit schemas of the raw inputs and of the tables the jobs write."""

from pyspark.sql.types import (ArrayType, LongType, StringType, StructField,
                               StructType, TimestampType)

LINES = StructType([StructField("line", StringType())])

POS_LEXICON = StructType([
    StructField("word", StringType()),
    StructField("tags", ArrayType(StringType())),
])

REQUEST_MESSAGES = StructType([
    StructField("msg_offset", LongType()),
    StructField("topic", StringType()),
    StructField("msg_key", StringType()),
    StructField("msg_value", StringType()),
    StructField("request_id", StringType()),
    StructField("sent_at", TimestampType()),
    StructField("logged_at", TimestampType()),
])

TRACK_CLICKS = StructType([
    StructField("click_id", LongType()),
    StructField("user_name", StringType()),
    StructField("track_id", StringType()),
    StructField("clicked_at", TimestampType()),
    StructField("received_at", TimestampType()),
])

SIGNUPS = StructType([
    StructField("signup_id", LongType()),
    StructField("user_name", StringType()),
    StructField("signed_up_at", TimestampType()),
    StructField("source", StringType()),
])

JSON_PAYLOADS = StructType([
    StructField("payload_id", LongType()),
    StructField("kind", StringType()),
    StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])

#: Schema of every table of the input folder that has one.
TABLE_SCHEMAS = {
    "catalog_lines": LINES,
    "play_lines": LINES,
    "vocabulary_lines": LINES,
    "lyrics_lines": LINES,
    "pos_lexicon": POS_LEXICON,
    "request_messages": REQUEST_MESSAGES,
    "track_clicks": TRACK_CLICKS,
    "signups": SIGNUPS,
    "json_payloads": JSON_PAYLOADS,
}

REJECTS = StructType([
    StructField("raw", StringType()),
    StructField("reason", StringType()),
])
