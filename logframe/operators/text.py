"""Text cleaning as table-to-table steps: sentences, tokens, normalization,
lemmas and stop words.

Each step takes and returns a flat table that carries the caller's key
columns, so the steps compose with ``DataFrame.transform`` and every
intermediate result can be inspected or checked on its own:

- sentences: ``(<keys>, sentence_idx, sentence)``
- tokens:    ``(<keys>, sentence_idx, token_idx, token)``

Indexes start at 0; ``token_idx`` restarts in every sentence. Filtering steps
keep the original ``token_idx``, so it may have gaps. Nothing here shuffles:
the word lists are small, size-checked broadcast tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.functions import text as tx
from logframe.operators.joins import bounded_broadcast


def split_sentences(df: DataFrame, text_col: str, keys) -> DataFrame:
    """One row per sentence of ``text_col``; NULL or blank text gives none."""
    keys = list(keys)
    return df.select(*keys, F.posexplode(tx.sentences(text_col)).alias("sentence_idx", "sentence")).withColumn(
        "sentence_idx", F.col("sentence_idx").cast("int")
    )


def tokenize(sentences: DataFrame, keys, separators: str = tx.SEPARATORS, on_separator: str = "split") -> DataFrame:
    """One row per token of each sentence, ``token_idx`` consecutive."""
    keys = list(keys)
    return sentences.select(
        *keys,
        "sentence_idx",
        F.posexplode(tx.tokens("sentence", separators, on_separator)).alias("token_idx", "token"),
    ).withColumn("token_idx", F.col("token_idx").cast("int"))


def tokenize_drop(sentences: DataFrame, keys, separators: str = tx.SEPARATORS) -> DataFrame:
    """Tokens where a chunk holding a separator is discarded whole."""
    return tokenize(sentences, keys, separators, on_separator="drop")


def normalize_tokens(tokens: DataFrame) -> DataFrame:
    """Letters only, lowercased; tokens left empty are dropped."""
    return tokens.withColumn("token", tx.letters_lower("token")).where(F.col("token") != "")


def prepare_lexicon(lexicon: DataFrame) -> DataFrame:
    """One lemma per form: forms trimmed and lowercased, NULL lemmas ignored,
    the smallest lowercased lemma when a form has several."""
    return (
        lexicon.where(F.col("lemma").isNotNull() & F.col("form").isNotNull())
        .select(
            F.lower(F.btrim(F.col("form"), F.lit(tx.ASCII_SPACE))).alias("form"),
            F.lower(F.col("lemma")).alias("lemma"),
        )
        .groupBy("form")
        .agg(F.min("lemma").alias("lemma"))
    )


def prepare_stop_words(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words, trimmed and lowercased, of every language."""
    return (
        stop_words.where(F.col("word").isNotNull())
        .select(F.lower(F.btrim(F.col("word"), F.lit(tx.ASCII_SPACE))).alias("word"))
        .distinct()
    )


def lemmatize(tokens: DataFrame, lexicon: DataFrame, prepared: bool = False) -> DataFrame:
    """Replace each token by its lemma; unknown forms pass through.

    Exactly one output row per input row: the lexicon is reduced to one lemma
    per form before the (broadcast) left join.
    """
    lex = lexicon if prepared else prepare_lexicon(lexicon)
    lex = bounded_broadcast(lex)
    cols = [c for c in tokens.columns if c != "token"]
    joined = tokens.join(lex, tokens["token"] == lex["form"], "left")
    return joined.select(*[tokens[c] for c in cols], F.coalesce(lex["lemma"], tokens["token"]).alias("token"))


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, prepared: bool = False) -> DataFrame:
    """Drop tokens equal (ignoring case) to a stop word; others unchanged."""
    stops = stop_words if prepared else prepare_stop_words(stop_words)
    stops = bounded_broadcast(stops)
    return tokens.join(stops, F.lower(tokens["token"]) == stops["word"], "left_anti")


def clean_tokens(
    df: DataFrame,
    text_col: str,
    keys,
    lexicon: DataFrame,
    stop_words: DataFrame,
    on_separator: str = "split",
) -> DataFrame:
    """The whole chain: sentences, tokens, normalization, lemmas, stop words.

    Returns ``(<keys>, sentence_idx, token_idx, token)`` with every token
    non-empty, lowercase, letters only and not a stop word.
    """
    keys = list(keys)
    sentences = split_sentences(df, text_col, keys)
    toks = tokenize(sentences, keys, on_separator=on_separator)
    return remove_stop_words(lemmatize(normalize_tokens(toks), lexicon), stop_words)
