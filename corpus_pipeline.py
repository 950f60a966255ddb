"""Clean a document collection for language-model training.

Five stages run in order: toxic documents go, repeated lines go, one document
of each group of near copies stays, documents that hold benchmark items go,
and what is left is encoded. Each stage takes and returns a DataFrame; all but
the last keep the columns of ``documents``.

    spark-submit corpus_pipeline.py <folder with documents, labels and benchmark> <output folder>
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.llm import bpe, decontaminate, lines, simhash, toxicity
from logframe.llm.common import documents
from logframe.sources.tables import materialize


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def without_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, _table(spark, tables_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines go, documents stay; n_chars follows the text."""
    cleaned = lines.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs, words_in_shingle=3, max_bits=2)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, _table(spark, tables_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of each document that is left."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return docs.select("doc_id", bpe.encode_and_decode(F.col("text"), tokenizer)["ids"].alias("ids"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark leaks", without_benchmark_leaks),
    ("token ids", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing each one's result."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
