"""Declared schemas of every table the library reads or writes.

Readers compare them with what is stored, so a table whose columns were
renamed or retyped fails when it is read rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOG_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("host", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

LOG_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("shipped_at", T.TimestampType()),
        T.StructField("encoding", T.StringType()),
    ]
)

HOSTS = T.StructType(
    [
        T.StructField("host_id", T.LongType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("env", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
    ]
)

# The eleven structured columns, in the order the structuring job emits them.
STRUCTURED_FIELDS = [
    T.StructField("log_timestamp", T.TimestampType()),
    T.StructField("log_level", T.StringType()),
    T.StructField("log_message", T.StringType()),
    T.StructField("log_length", T.IntegerType()),
    T.StructField("log_year", T.IntegerType()),
    T.StructField("log_month", T.IntegerType()),
    T.StructField("log_day", T.IntegerType()),
    T.StructField("log_hour", T.IntegerType()),
    T.StructField("log_minute", T.IntegerType()),
    T.StructField("log_second", T.IntegerType()),
    T.StructField("log_message_length", T.IntegerType()),
]
STRUCTURED_COLUMNS = [f.name for f in STRUCTURED_FIELDS]

KEY_FIELDS = [
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
]

# The table the structuring command writes.
STRUCTURED = T.StructType(STRUCTURED_FIELDS)

# The structured archive: line keys plus the eleven structured columns.
LOG_ARCHIVE = T.StructType(KEY_FIELDS + STRUCTURED_FIELDS)

# The loaded table kept by incremental ingestion: keys, arrival time, structure.
INGESTED = T.StructType(
    KEY_FIELDS + [T.StructField("received_at", T.TimestampType())] + STRUCTURED_FIELDS
)

LEXICON = T.StructType(
    [T.StructField("form", T.StringType()), T.StructField("lemma", T.StringType())]
)

STOP_WORDS = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("lang", T.StringType())]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

INBOX_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

ERASURE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

RAW_TEXT = T.StructType([T.StructField("value", T.StringType())])

TABLES = {
    "log_lines": LOG_LINES,
    "log_files": LOG_FILES,
    "hosts": HOSTS,
    "log_archive": LOG_ARCHIVE,
    "lexicon": LEXICON,
    "stop_words": STOP_WORDS,
    "documents": DOCUMENTS,
    "inbox_files": INBOX_FILES,
    "erasure_requests": ERASURE_REQUESTS,
}
