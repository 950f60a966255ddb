"""Shipped files as the collector holds them: base64 bodies, often compressed,
in several text encodings. Files are decoded one by one, so a damaged one is
set aside with the reason and the others go on."""

from __future__ import annotations

import base64
import binascii
import gzip
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

#: Declared encodings without case, white space, "-" and "_", with Python's codec and byte-order mark.
ENCODINGS = {
    "utf8": ("utf-8", b"\xef\xbb\xbf"),
    "latin1": ("latin-1", b""),
    "iso88591": ("latin-1", b""),
    "utf16le": ("utf-16-le", b"\xff\xfe"),
}
GZIP_START = b"\x1f\x8b"

NO_BODY, NOT_BASE64, DAMAGED_GZIP, UNKNOWN_ENCODING, INVALID_TEXT = "no body", "not base64", "damaged gzip data", "unknown encoding", "invalid bytes for the encoding"


def decode_body(body: str | None, encoding: str | None) -> tuple[str | None, str | None]:
    """The text of one file, or None and the reason why there is none.

    Compression is told by the data, not by the file's name. A missing encoding
    is UTF-8; one byte-order mark of the encoding at the start is dropped.
    """
    if body is None:
        return None, NO_BODY
    try:
        data = base64.b64decode(body, validate=True)
    except (binascii.Error, ValueError):
        return None, NOT_BASE64
    if data.startswith(GZIP_START):
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return None, DAMAGED_GZIP
    name = "utf8" if encoding is None else "".join(encoding.lower().split()).replace("-", "").replace("_", "")
    if name not in ENCODINGS:
        return None, UNKNOWN_ENCODING
    codec, mark = ENCODINGS[name]
    try:
        return data.removeprefix(mark).decode(codec), None
    except UnicodeDecodeError:
        return None, INVALID_TEXT


@pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("reason", T.StringType())]))
def _decoded(body: pd.Series, encoding: pd.Series) -> pd.DataFrame:
    # pandas may hold missing strings as NaN.
    return pd.DataFrame([decode_body(*(x if isinstance(x, str) else None for x in pair)) for pair in zip(body, encoding, strict=True)], columns=["text", "reason"])


def decode_files(files: DataFrame) -> DataFrame:
    """``files`` with ``text`` and ``reason`` instead of ``body``; one of the two is NULL."""
    decoded = files.withColumn("_decoded", _decoded("body", "encoding"))
    return decoded.select(*[c for c in files.columns if c != "body"], "_decoded.text", "_decoded.reason")


def lines_of(text: Column) -> Column:
    """The lines of a text as an array: LF or CR LF ends a line, and an ending
    at the very end starts no further one. An empty text has none."""
    parts = F.split(text, "\r?\n")
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(parts)


def file_lines(decoded: DataFrame) -> DataFrame:
    """``(file_id, line_no, text)`` of all decoded files, numbered from 1."""
    lines = decoded.where("text is not null").select("file_id", F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
    return lines.select("file_id", (F.col("at") + 1).cast("int").alias("line_no"), F.col("line").alias("text"))
