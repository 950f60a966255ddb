"""Column expressions that read the header of a ``[timestamp] level: message`` line.

Every function takes and returns a :class:`~pyspark.sql.Column` built from
Spark built-ins, so the parsing stays inside whole-stage code generation.
The three fields are independent, unanchored searches of the whole line: a
malformed line still yields whatever parts it has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stamp is accepted only in this shape: date, space or T, clock, optional
# fraction, optional zone. Anything else (time only, a bare year, comma
# fractions, day/month names) yields NULL rather than a guess.
STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# Level: a word directly after "] " and directly before ":".
LEVEL_PATTERN = r"\] ([A-Za-z0-9_]+):"

# ASCII white space as the text jobs define it.
ASCII_SPACE = " \t\n\u000b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_final_cr(text) -> Column:
    """Drop one carriage return at the end of the line (CRLF files)."""
    t = _col(text)
    return F.when(t.endswith("\r"), t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)


def first_bracket(text) -> Column:
    """Contents of the first ``[...]`` span of the line, ``''`` if none."""
    return F.regexp_extract(_col(text), r"\[([^\]\n]*)\]", 1)


def parse_stamp(stamp) -> Column:
    """A validated stamp string as a TIMESTAMP; zoned stamps move to UTC.

    Unzoned stamps are read as UTC whatever the session zone is, because a
    ``Z`` is appended before the cast. Impossible dates give NULL.
    """
    s = _col(stamp)
    zoned = F.when(s.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(STAMP_PATTERN), zoned.try_cast("timestamp"))


def extract_timestamp(text) -> Column:
    """The first bracketed span, as a UTC timestamp when well formed."""
    return parse_stamp(first_bracket(text))


def extract_level(text) -> Column:
    """The first word that follows ``] `` and ends in ``:``; ``''`` if none."""
    return F.regexp_extract(_col(text), LEVEL_PATTERN, 1)


def extract_message(text) -> Column:
    """Everything after the first ``': '`` of the line; ``''`` if none."""
    t = _col(text)
    pos = F.instr(t, ": ")
    return F.when(t.isNull(), F.lit(None)).when(pos > 0, t.substr(pos + 2, F.length(t))).otherwise(F.lit(""))


def is_error_class(level) -> Column:
    """Error-class levels: ERROR, CRITICAL or FATAL in any case."""
    return F.upper(_col(level)).isin("ERROR", "CRITICAL", "FATAL")
