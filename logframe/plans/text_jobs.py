"""Text jobs over log messages and documents: the cleaning chain and word
frequencies.

The chain steps (sentences to stop words) run on every archive row so their
keys stay visible; the counting jobs clean each distinct message once and
weight it by the rows that hold it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.functions.english import default_word_lists
from logframe.operators import text as tt
from logframe.operators import search, words
from logframe.plans.common import table
from logframe.sources import reports
from logframe.sources.tables import work_dir

KEYS = ["file_id", "line_no"]


def _archive(spark, tables_dir, extra=()):
    return table(spark, tables_dir, "log_archive", [*KEYS, *extra, "log_message"])


def _word_lists(spark, tables_dir):
    return table(spark, tables_dir, "lexicon"), table(spark, tables_dir, "stop_words")


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.split_sentences(_archive(spark, tables_dir), "log_message", KEYS)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.tokenize(split_sentences(spark, tables_dir), KEYS)


def tokenize_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.tokenize_drop(split_sentences(spark, tables_dir), KEYS)


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.normalize_tokens(tokenize(spark, tables_dir))


def lemmatize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.lemmatize(normalize_tokens(spark, tables_dir), table(spark, tables_dir, "lexicon"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.remove_stop_words(lemmatize(spark, tables_dir), table(spark, tables_dir, "stop_words"))


def clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    lexicon, stops = _word_lists(spark, tables_dir)
    return tt.clean_tokens(_archive(spark, tables_dir), "log_message", KEYS, lexicon, stops)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lexicon, stops = _word_lists(spark, tables_dir)
    return words.word_counts(table(spark, tables_dir, "log_archive", ["log_message"]), lexicon, stops)


def word_counts_drop_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    lexicon, stops = _word_lists(spark, tables_dir)
    msgs = table(spark, tables_dir, "log_archive", ["log_message"])
    return words.word_counts(msgs, lexicon, stops, on_separator="drop")


def top_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    lexicon, stops = _word_lists(spark, tables_dir)
    return words.top_words(table(spark, tables_dir, "log_archive", ["log_message"]), lexicon, stops, n=n)


def _written_word_report(spark, tables_dir, lexicon, stops, output):
    report = words.word_report(table(spark, tables_dir, "log_archive", ["log_message"]), lexicon, stops)
    out = output or work_dir(spark, "word_report")
    reports.write_report(report, out)
    return reports.read_report(spark, out, "word STRING, count BIGINT").orderBy(F.desc("count"), "word")


def word_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the whole vocabulary, most frequent first, as CSV with a header;
    return it as read back, in the same order."""
    return _written_word_report(spark, tables_dir, *_word_lists(spark, tables_dir), output)


def word_report_default_lists(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The word report of logs alone, with the library's own lemmas and stop words."""
    return _written_word_report(spark, tables_dir, *default_word_lists(spark), output)


def word_counts_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    lexicon, stops = _word_lists(spark, tables_dir)
    msgs = table(spark, tables_dir, "log_archive", ["log_level", "log_message"])
    return words.word_counts_by(msgs, ["log_level"], lexicon, stops)


def word_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    lexicon, stops = _word_lists(spark, tables_dir)
    msgs = table(spark, tables_dir, "log_archive", ["log_year", "log_month", "log_message"]).where(
        F.col("log_year").isNotNull() & F.col("log_month").isNotNull()
    )
    return words.word_counts_by(msgs, ["log_year", "log_month"], lexicon, stops)


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    lexicon, stops = _word_lists(spark, tables_dir)
    return words.word_document_frequency(_archive(spark, tables_dir), lexicon, stops)


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lexicon, stops = _word_lists(spark, tables_dir)
    return words.bigram_counts(table(spark, tables_dir, "log_archive", ["log_message"]), lexicon, stops)


def word_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    lexicon, stops = _word_lists(spark, tables_dir)
    return words.word_cooccurrence(_archive(spark, tables_dir), lexicon, stops)


def document_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies of the prose collection, most frequent first."""
    lexicon, stops = _word_lists(spark, tables_dir)
    docs = table(spark, tables_dir, "documents", ["text"])
    # Exact copies are cleaned once; grouping by text also spreads the
    # documents over many tasks before the text work.
    return words.word_counts(docs, lexicon, stops, text_col="text").orderBy(F.desc("count"), "word")


def search_log_messages(
    spark: SparkSession,
    tables_dir: str,
    phrases: Sequence[str] = ("payment failed", "disk write error", "connection refused"),
    top: int = 20,
    index: str | None = None,
) -> DataFrame:
    """Index the words of all archived messages and return the best matches of each phrase."""
    lexicon, stops = _word_lists(spark, tables_dir)
    path = index or work_dir(spark, "word-index")
    search.build_word_index(table(spark, tables_dir, "log_archive", ["log_message"]), lexicon, stops, path)
    return search.search(spark, path, phrases, lexicon, stops, top).withColumnRenamed("message", "log_message")


# Expected-result SQL (DuckDB dialect) for the word counts: the same cleaning rules
# written with string functions and lists instead of Spark's array functions.
# Sentence ends are marked with a line feed first, since DuckDB's regular
# expressions have no look-behind. DuckDB lowercases with the simple case
# mapping, so the two full-mapping differences (dotted capital I, final
# sigma) are applied by hand.
_CLEAN_TOKENS_CTE = """
WITH lex AS (
  SELECT lower(trim(form, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS form, min(lower(lemma)) AS lemma
  FROM lexicon WHERE form IS NOT NULL AND lemma IS NOT NULL GROUP BY 1
), stops AS (
  SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS word
  FROM stop_words WHERE word IS NOT NULL
), sentences AS (
  SELECT unnest(regexp_split_to_array(
           regexp_replace(log_message, '([.!?])[ \\t\\n\\x0B\\f\\r]', '\\1' || chr(10), 'g'),
           '\\r\\n|\\n|\\r')) AS s
  FROM log_archive WHERE log_message IS NOT NULL
), chunks AS (
  SELECT trim(unnest(regexp_split_to_array(s, '[ \\t\\n\\x0B\\f\\r]+')), '.,;:!?*()"''-') AS c FROM sentences
), pieces AS (
  SELECT {pieces} FROM chunks WHERE c <> ''
), normalized AS (
  SELECT lower(replace(regexp_replace(regexp_replace(p, '[^\\p{{L}}]', '', 'g'), '(\\p{{L}})Σ$', '\\1ς'),
                       'İ', 'i' || chr(775))) AS t
  FROM pieces
), lemmas AS (
  SELECT coalesce(lex.lemma, n.t) AS word FROM normalized n LEFT JOIN lex ON n.t = lex.form WHERE n.t <> ''
)
"""
WORD_COUNTS_SQL = _CLEAN_TOKENS_CTE.format(pieces="unnest(regexp_split_to_array(c, '[#=_/@.]')) AS p") + """
SELECT word, COUNT(*) AS count FROM lemmas WHERE word NOT IN (SELECT word FROM stops) GROUP BY word
"""
WORD_COUNTS_DROP_MODE_SQL = _CLEAN_TOKENS_CTE.format(pieces="c AS p") .replace(
    "FROM chunks WHERE c <> ''", "FROM chunks WHERE c <> '' AND NOT regexp_matches(c, '[#=_/@.]')"
) + """
SELECT word, COUNT(*) AS count FROM lemmas WHERE word NOT IN (SELECT word FROM stops) GROUP BY word
"""
TOP_WORDS_SQL = WORD_COUNTS_SQL.rstrip() + " ORDER BY count DESC, word LIMIT 20\n"
