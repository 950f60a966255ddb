"""Ranked full-text search over log messages with a stored word index.

The index is two Parquet tables: ``postings``, one row for each word of each
message, sorted by word, and ``messages`` with the texts. A search reads only
the row groups that can hold its words, so its cost follows the frequency of
those words rather than the size of the archive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logframe.operators import text as tt
from logframe.operators.joins import spread

#: How fast further occurrences of a word stop counting, and how much long messages are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def build_word_index(messages: DataFrame, lexicon: DataFrame, stop_words: DataFrame, path: str, text_col: str = "log_message") -> None:
    """Write the index of all distinct messages that have a cleaned word.

    ``postings (word, message_key, occurrences, words)`` counts a word in a
    message and the message's words in all; ``messages (message_key, message)``
    leads back to the texts. NULL messages are left out, repeated ones count once.
    """
    distinct = messages.select(F.col(text_col).alias("message")).where("message is not null").distinct()
    keyed = distinct.withColumn("message_key", F.unhex(F.sha2("message", 256)))
    tokens = spread(tt.clean_tokens(keyed, "message", ["message_key"], lexicon, stop_words), "message_key")
    counted = tokens.groupBy("message_key", F.col("token").alias("word")).agg(F.count("*").alias("occurrences"))
    sized = counted.withColumn("words", F.sum("occurrences").over(Window.partitionBy("message_key")))
    # A frequent word spreads over several files: the message key splits its range.
    sized.repartitionByRange("word", "message_key").sortWithinPartitions("word", "message_key").write.parquet(f"{path}/postings")
    with_words = messages.sparkSession.read.parquet(f"{path}/postings").select("message_key").distinct()
    keyed.join(with_words, "message_key", "left_semi").write.parquet(f"{path}/messages")


def search(spark: SparkSession, path: str, phrases: Sequence[str], lexicon: DataFrame, stop_words: DataFrame, top: int = 20) -> DataFrame:
    """``(phrase, rank, message, score)``: the ``top`` best messages for each phrase.

    A phrase is its set of cleaned words. A message scores for each of them it
    holds: more for rare words, for repeated ones and in short messages (BM25).
    Scores equal to nine decimals are ordered by message. Phrases without a
    cleaned word, or whose words occur nowhere, have no rows.
    """
    postings, messages = (spark.read.parquet(f"{path}/{name}") for name in ("postings", "messages"))
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").withColumn("text", F.col("phrase"))
    wanted = tt.clean_tokens(asked, "text", ["phrase"], lexicon, stop_words).select("phrase", F.col("token").alias("word")).distinct()
    words = [(r.phrase, r.word) for r in wanted.collect()]  # as many as the caller's phrases have
    size = messages.count()
    average = (postings.agg(F.sum("occurrences")).first()[0] or 0) / max(size, 1)

    # The literal list of words reaches the scan and skips all other row groups.
    found = postings.where(F.col("word").isin(sorted({w for _, w in words})))
    holding = found.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log1p((size - F.col("n") + 0.5) / (F.col("n") + 0.5))
    f, held_back = F.col("occurrences"), 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("words") / F.lit(average or 1.0)
    weight = rarity * (SATURATION + 1) * f / (f + SATURATION * held_back)
    terms = F.broadcast(spark.createDataFrame(words, "phrase string, word string"))
    scored = found.join(F.broadcast(holding), "word").join(terms, "word").groupBy("phrase", "message_key").agg(F.sum(weight).alias("score"))

    # Texts are fetched only for messages that can still be among the best.
    rounded = F.round("score", 9)
    best = scored.withColumn("place", F.rank().over(Window.partitionBy("phrase").orderBy(rounded.desc()))).where(F.col("place") <= top)
    order = Window.partitionBy("phrase").orderBy(rounded.desc(), "message")
    ranked = best.join(messages, "message_key").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("phrase", "rank", "message", "score")
