"""Array expressions for sentences and tokens.

They run inside one projection per row (Spark's higher-order functions), so
splitting text never leaves the JVM and never needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, LF, VT, FF, CR. No-break and zero-width
# spaces are deliberately not white space.
ASCII_SPACE = " \t\n\u000b\f\r"
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# A sentence ends after . ! or ? followed by ASCII white space, and at every
# line break.
SENTENCE_BREAK = "(?<=[.!?])" + ASCII_SPACE_CLASS + "|\\r\\n|\\n|\\r"

# Characters stripped from both ends of each white-space separated chunk.
EDGE_CHARS = ".,;:!?*()\"'-"

# Characters at which a chunk is split further (or for which it is dropped).
SEPARATORS = "#=_/@."


def separator_class(separators: str = SEPARATORS) -> str:
    """A regex character class matching any of ``separators``, escaped."""
    return "[" + "".join("\\" + c if not c.isalnum() else c for c in separators) + "]"


def sentences(text) -> Column:
    """The trimmed, non-empty sentences of ``text`` (an array; NULL for NULL)."""
    t = F.col(text) if isinstance(text, str) else text
    pieces = F.transform(F.split(t, SENTENCE_BREAK), lambda s: F.btrim(s, F.lit(ASCII_SPACE)))
    return F.filter(pieces, lambda s: s != "")


def tokens(sentence, separators: str = SEPARATORS, on_separator: str = "split") -> Column:
    """The tokens of one sentence, in text order.

    The sentence is split at runs of ASCII white space, each chunk loses
    ``EDGE_CHARS`` at both ends, and then a chunk still holding a separator
    is split at every separator (``"split"``) or discarded whole (``"drop"``).
    Empty pieces never become tokens.
    """
    s = F.col(sentence) if isinstance(sentence, str) else sentence
    chunks = F.transform(F.split(s, ASCII_SPACE_CLASS + "+"), lambda c: F.btrim(c, F.lit(EDGE_CHARS)))
    sep = separator_class(separators)
    if on_separator == "split":
        pieces = F.flatten(F.transform(chunks, lambda c: F.split(c, sep)))
        return F.filter(pieces, lambda p: p != "")
    if on_separator == "drop":
        return F.filter(chunks, lambda c: (c != "") & ~c.rlike(sep))
    raise ValueError(f"on_separator must be 'split' or 'drop', not {on_separator!r}")


def letters_lower(token) -> Column:
    """Keep Unicode letters only, then lowercase (full mapping, no locale)."""
    t = F.col(token) if isinstance(token, str) else token
    return F.lower(F.regexp_replace(t, "[^\\p{L}]", ""))
