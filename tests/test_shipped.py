"""Decoding of shipped files; all bodies are made up for the test."""

import base64
import gzip

from logframe.operators import shipped
from logframe.plans import ingest_jobs


def _body(data):
    return base64.b64encode(data).decode()


PACKED = gzip.compress("a\nb\r\n\r\nlast".encode())
GOOD = {
    "plain": (_body(b"one\ntwo\r\n"), "UTF-8", ["one", "two"]),
    "no encoding, mark, blank lines": (_body("﻿\n\né\r\r\n".encode()), None, ["", "", "é\r"]),
    "packed": (_body(PACKED), "utf_8", ["a", "b", "", "last"]),
    "two packed parts": (_body(PACKED + gzip.compress(b"!")), "utf8", ["a", "b", "", "last!"]),
    "latin": (_body(b"caf\xe9"), " ISO 8859-1 ", ["café"]),
    "latin keeps what looks like a mark": (_body(b"\xef\xbb\xbfx"), "Latin1", ["ï»¿x"]),
    "wide": (_body("﻿ü\n€".encode("utf-16-le")), "UTF-16LE", ["ü", "€"]),
    "two marks": (_body("﻿﻿x".encode()), "utf8", ["﻿x"]),
    "empty": ("", "utf8", []),
    "one line end": (_body(b"\n"), "utf8", [""]),
}
BAD = {
    shipped.NO_BODY: (None, "utf8"),
    shipped.NOT_BASE64: ("a*b=", "utf8"),
    shipped.DAMAGED_GZIP: (_body(PACKED[:-9]), "utf8"),
    shipped.UNKNOWN_ENCODING: (_body(b"x"), "ebcdic"),
    shipped.INVALID_TEXT: (_body(b"\xff\xfe"), "utf8"),
}


def test_lines_and_reasons(spark):
    rows = [(i, "p.txt", encoding, body) for i, (body, encoding, _) in enumerate(GOOD.values())]
    rows += [(100 + i, "p.gz", encoding, body) for i, (body, encoding) in enumerate(BAD.values())]
    broken_sum = bytearray(PACKED)
    broken_sum[-6] ^= 1
    rows += [(200, "p", "utf8", _body(bytes(broken_sum))), (201, "p", "utf16le", _body(b"odd")), (202, "p", "", _body(b"x"))]
    decoded = shipped.decode_files(spark.createDataFrame(rows, "file_id long, path string, encoding string, body string"))
    lines = {}
    for r in shipped.file_lines(decoded).orderBy("file_id", "line_no").collect():
        lines.setdefault(r.file_id, []).append((r.line_no, r.text))
    assert lines == {i: list(enumerate(due, 1)) for i, (_, _, due) in enumerate(GOOD.values()) if due}
    reasons = {r.file_id: r.reason for r in decoded.where("reason is not null").collect()}
    assert reasons == {100 + i: reason for i, reason in enumerate(BAD)} | {200: shipped.DAMAGED_GZIP, 201: shipped.INVALID_TEXT, 202: shipped.UNKNOWN_ENCODING}


def test_stored_files_are_decoded_or_set_aside(spark, data_dir, scratch):
    lines = ingest_jobs.decode_shipped_files(spark, f"{data_dir}/sf0.01", target=scratch)
    files = spark.read.parquet(f"{data_dir}/sf0.01/inbox_files.parquet").collect()
    rejected = {r.file_id for r in spark.read.parquet(f"{scratch}/rejected").collect()}
    texts = {f.file_id: shipped.decode_body(f.body, f.encoding)[0] for f in files}
    assert rejected == {i for i, text in texts.items() if text is None} and 0 < len(rejected) < len(files) / 2
    due = {i: text.count("\n") + (not text.endswith("\n")) for i, text in texts.items() if text}
    assert {r.file_id: r["count"] for r in lines.groupBy("file_id").count().collect()} == due
