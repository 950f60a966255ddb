"""Jobs that apply the training-data operators to the tables of a folder.

Each takes ``(spark, tables_dir)`` and returns a DataFrame over the whole
table. Where consumers compare results across runs, texts and id lists are
returned as digests; the operators themselves return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.llm import alignment, bpe, collocations, decontaminate, language, lines, neighbours, odd_sketches, personal_data, sharding, simhash, token_files, toxicity
from logframe.llm.common import documents, held_out
from logframe.sources.tables import materialize, work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 64-bit fingerprint of each document and the group of near copies it is in."""
    found = simhash.near_duplicates(documents(spark, tables_dir), words_in_shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, with the sentences that cause it."""
    docs = documents(spark, tables_dir)
    model = toxicity.train(docs, _table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("found"))
    predicted = (F.col("found.score") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.score", predicted.alias("predicted"), "found.offending")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item that stands in a document, with the share of it found there."""
    return decontaminate.contaminated_documents(documents(spark, tables_dir), _table(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand elsewhere in the collection, and how many went."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return lines.drop_repeated_lines(docs, count_column="lines_removed")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its byte-level ids and of their text."""
    coded = bpe.encode_and_decode(F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = documents(spark, tables_dir).select("doc_id", coded.alias("coded"))
    return tokens.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal size in bytes, equal texts together."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    narrow = documents(spark, tables_dir).select("doc_id", size.alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("text_key"))
    placed = sharding.shards_of_equal_size(narrow, 8, group=F.struct("text_crc32", "text_key", "size"), tie=F.col("doc_id"), size=F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from those that name theirs."""
    docs = documents(spark, tables_dir)
    found = language.language(language.train(docs), F.col("text"))
    named = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors by inner product for every twentieth vector."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of personal data in each document, and where all of it stands."""
    found = personal_data.personal_data(documents(spark, tables_dir).select("doc_id", "text"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("rule_spans", lambda s: s["kind"] == number)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined("rule_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token id files, read them back, and say where each document lies."""
    path = work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(documents(spark, tables_dir), path, tokenizer, end_id=2)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    linked = alignment.align_links(F.col("text"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    # The links feed both the corpus-wide counts and the result.
    written = materialize(documents(spark, tables_dir).select("doc_id", linked.alias("found")).select("doc_id", "found.*"), "alignment")
    strength = alignment.link_strength(F.col("links"), alignment.link_counts(written, "links"))
    n_groups = F.size("links").cast("long")
    found = written.select("doc_id", "n_a", "n_b", n_groups.alias("n_groups"), n_groups.alias("n_links"), strength.alias("strength"), "groups_sha256")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "strength.*", "groups_sha256")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that stand together most, against how often their parts occur."""
    return collocations.collocations(documents(spark, tables_dir))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word runs, and the one to keep of each."""
    found = odd_sketches.near_duplicates(documents(spark, tables_dir), words_in_shingle=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
