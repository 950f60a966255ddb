"""Word frequencies of cleaned, lemmatized, non-stop words.

Log messages repeat heavily: a few message shapes dominate. So the text is
cleaned once per distinct message, and each message's tokens carry a weight,
the number of rows (or entries) holding it. Counting is then a weighted sum
with map-side partial aggregation, which also absorbs hot words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logframe.operators import text as tt
from logframe.operators.joins import spread
from logframe.sources.tables import materialize


def message_weights(df: DataFrame, text_col: str = "log_message", dims=()) -> DataFrame:
    """Distinct ``(dims, text)`` with ``weight`` = rows holding it."""
    return df.groupBy(*dims, text_col).agg(F.count(F.lit(1)).alias("weight"))


def entry_weights(df: DataFrame, text_col: str = "log_message", dims=(), key=("file_id", "line_no")) -> DataFrame:
    """Distinct ``(dims, text)`` with ``weight`` = distinct entries holding it.

    Copies of an entry (equal key) count once.
    """
    entries = df.select(*key, *dims, text_col).distinct()
    return entries.groupBy(*dims, text_col).agg(F.count(F.lit(1)).alias("weight"))


def weighted_tokens(weighted: DataFrame, lexicon, stop_words, text_col: str = "log_message", dims=(), on_separator="split", message_key=False) -> DataFrame:
    """Clean tokens of each distinct text, carrying its dims and weight.

    With ``message_key`` a ``msg_key`` column (SHA-256 of the text) is kept to
    tell messages apart without carrying their text on every token.
    """
    df = weighted
    keys = [*dims, "weight"]
    if message_key:
        df = df.withColumn("msg_key", F.unhex(F.sha2(F.col(text_col), 256)))
        keys = ["msg_key", *keys]
    return tt.clean_tokens(df, text_col, keys, lexicon, stop_words, on_separator=on_separator)


def word_counts(df: DataFrame, lexicon, stop_words, text_col: str = "log_message", on_separator: str = "split") -> DataFrame:
    """``(word, count)``: occurrences of each cleaned word over all rows."""
    toks = weighted_tokens(message_weights(df, text_col), lexicon, stop_words, text_col, on_separator=on_separator)
    return toks.groupBy(F.col("token").alias("word")).agg(F.sum("weight").cast("long").alias("count"))


def word_report(df: DataFrame, lexicon, stop_words, text_col: str = "log_message") -> DataFrame:
    """The whole vocabulary, most frequent first, ties by word."""
    return word_counts(df, lexicon, stop_words, text_col).orderBy(F.desc("count"), "word")


def top_words(df: DataFrame, lexicon, stop_words, text_col: str = "log_message", n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ties by word (a top-k, not a sort)."""
    return word_report(df, lexicon, stop_words, text_col).limit(n)


def word_counts_by(df: DataFrame, dims, lexicon, stop_words, text_col: str = "log_message") -> DataFrame:
    """``(dims..., word, count)``: occurrences per group of ``dims``."""
    toks = weighted_tokens(message_weights(df, text_col, dims), lexicon, stop_words, text_col, dims)
    return toks.groupBy(*dims, F.col("token").alias("word")).agg(F.sum("weight").cast("long").alias("count"))


def word_document_frequency(df: DataFrame, lexicon, stop_words, text_col: str = "log_message") -> DataFrame:
    """``(word, entries, share)``: distinct entries holding each word, and
    their share of all distinct entries (token-less ones included)."""
    weighted = entry_weights(df, text_col)
    toks = weighted_tokens(weighted, lexicon, stop_words, text_col, message_key=True)
    per_message = toks.select("msg_key", "weight", "token").distinct()
    total = df.select("file_id", "line_no").distinct().count()
    counts = per_message.groupBy(F.col("token").alias("word")).agg(F.sum("weight").cast("long").alias("entries"))
    return counts.withColumn("share", F.col("entries") / F.lit(float(total)) if total else F.lit(None).cast("double"))


def bigram_counts(df: DataFrame, lexicon, stop_words, text_col: str = "log_message") -> DataFrame:
    """``(bigram, count)``: each token and the next surviving token of its
    sentence, joined by a space; repeated rows count again."""
    toks = weighted_tokens(message_weights(df, text_col), lexicon, stop_words, text_col, message_key=True)
    w = Window.partitionBy("msg_key", "sentence_idx").orderBy("token_idx")
    nxt = F.lead("token").over(w)
    pairs = spread(toks, "msg_key").select("weight", "token", nxt.alias("next"))
    bigrams = pairs.where(F.col("next").isNotNull()).select("weight", F.concat_ws(" ", "token", "next").alias("bigram"))
    return bigrams.groupBy("bigram").agg(F.sum("weight").cast("long").alias("count"))


def pairs_of_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All word pairs ``(word_a, word_b, entries)`` of distinct ``sets (set, words, weight)``.

    A word of a single set has all its pairs there, so the first table's counts
    are complete. The second one's pairs, of words that several sets hold, are
    still to be added up. Each word is paired in a row of its own, so no row
    holds all pairs of a long set.
    """
    placed = sets.select("set", F.explode("words").alias("word"))
    several = placed.groupBy("word").count().where(F.col("count") > 1)
    shared = placed.join(several, "word", "left_semi").groupBy("set").agg(F.array_sort(F.collect_list("word")).alias("shared"))
    none = F.array().cast("array<string>")
    marked = sets.join(shared, "set", "left").withColumn("shared", F.coalesce("shared", none))
    split = materialize(marked.select("weight", "shared", F.array_except("words", "shared").alias("own")), "word-sets")

    def paired(words: str, others: Column) -> DataFrame:
        """Each of the sorted ``words`` with the later ones and with ``others``."""
        first = split.select("weight", "own", "shared", F.posexplode(words).alias("at", "word"))
        later = F.slice(words, F.col("at") + 2, F.size(words))
        pairs = first.select("weight", "word", F.explode(F.concat(later, others)).alias("other"))
        return pairs.select(F.least("word", "other").alias("word_a"), F.greatest("word", "other").alias("word_b"), F.col("weight").alias("entries"))

    return paired("own", F.col("shared")), paired("shared", none)


def word_cooccurrence(df: DataFrame, lexicon, stop_words, text_col: str = "log_message") -> DataFrame:
    """``(word_a, word_b, entries)``: distinct entries holding both words.

    Messages with the same words are counted as one word set, and only pairs
    that several sets may hold are shuffled.
    """
    weighted = entry_weights(df, text_col)
    toks = weighted_tokens(weighted, lexicon, stop_words, text_col, message_key=True)
    per_message = toks.groupBy("msg_key", "weight").agg(F.array_sort(F.collect_set("token")).alias("words"))
    distinct = per_message.where(F.size("words") > 1).groupBy("words").agg(F.sum("weight").cast("long").alias("weight"))
    complete, parts = pairs_of_sets(materialize(distinct.withColumn("set", F.monotonically_increasing_id()), "word-sets"))
    return complete.union(parts.groupBy("word_a", "word_b").agg(F.sum("entries").cast("long").alias("entries")))
