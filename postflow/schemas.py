"""Explicit schemas of every table the jobs read or write."""

from pyspark.sql import types as T

FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

TOPIC_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

POST_CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("version", T.LongType()),
])

_HASHTAG = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
])

FEED_ARCHIVE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(_HASHTAG)),
    ])),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
    ])),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
])

TRACK_TERMS = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

# The eight-field post record, in the order the jobs return it.
POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweet", T.BooleanType()),
    T.StructField("inReplyToStatusId", T.StringType()),
    T.StructField("hashTags", T.ArrayType(T.StringType())),
    T.StructField("username", T.StringType()),
    T.StructField("timeStamp", T.StringType()),
    T.StructField("lang", T.StringType()),
])
POST_COLUMNS = [f.name for f in POST.fields]

# The post view exposed to SQL users lists its columns alphabetically, as a
# view built by bean reflection does.
POST_VIEW = T.StructType(sorted(POST.fields, key=lambda f: f.name))

# A message on the post topic: a JSON object with these field names.
TOPIC_MESSAGE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("isRetweet", T.BooleanType()),
    T.StructField("inReplyStsId", T.StringType()),
    T.StructField("hashTagList", T.ArrayType(T.StringType())),
    T.StructField("username", T.StringType()),
    T.StructField("timeStamp", T.StringType()),
    T.StructField("lang", T.StringType()),
])

# Envelope of a message as written to a topic folder.
TOPIC_ENVELOPE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Column families and qualifiers of the keyed post table.
TWEET_INFO = "tweet-info"
GENERAL_INFO = "general-info"
REQUIRED_CELLS = [
    (TWEET_INFO, "text"),
    (TWEET_INFO, "hashtags"),
    (TWEET_INFO, "is_retweet"),
    (GENERAL_INFO, "username"),
    (GENERAL_INFO, "timestamp_ms"),
    (GENERAL_INFO, "lang"),
]
OPTIONAL_CELLS = [(TWEET_INFO, "reply_to")]
