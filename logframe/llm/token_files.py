"""Token id files: a tokenised collection in range-coded, checksummed blocks.

The files are Parquet. Each row is a segment: a run of whole documents in id
order, their token counts, and their ids in coded blocks (see
:mod:`logframe.llm.range_coder`). Segments are read without regard to each
other, so any task can pick up any of them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logframe.llm.bpe import copied
from logframe.llm.common import partitions, text_slices
from logframe.llm.range_coder import decode_blocks, encode_blocks

#: Token ids in a segment, about; a longer document makes a longer one.
SEGMENT = 4_000_000
#: Text encoded at once. A tokenizer's results take some forty times the memory of new words.
BYTES_AT_ONCE = 2 << 20
#: Words whose ids a task remembers.
WORDS_KEPT = 500_000

_SEGMENT_SCHEMA = "part int, segment int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, vocabulary int, sums array<bigint>, blocks array<binary>"


class WordEncoder:
    """A tokenizer that never joins characters across white space, with its words remembered."""

    def __init__(self, definition: str, end_id: int):
        # Spark runs a task on every core; threads of the tokenizer's own would only take more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.vocabulary = max(self.tokenizer.get_vocab().values()) + 1
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, encoded, strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, the end id after each, and the number of ids of each text."""
        cut = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        offsets = cut.offsets.to_numpy().astype(np.int64)
        words = cut.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self._learn(distinct)
        ids = [*map(self.known.__getitem__, distinct), np.array([self.end_id], "<u4").tobytes()]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(lengths) - lengths
        at = np.insert(words.indices.to_numpy().astype(np.int64), offsets[1:] - offsets[0], len(distinct))
        ends = np.concatenate([[0], np.cumsum(lengths[at])])[offsets - offsets[0] + np.arange(len(offsets))]
        return copied(np.frombuffer(b"".join(ids), "<u4"), starts[at], lengths[at]), np.diff(ends)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts and write their ids to ``path``, ascending by ``doc_id``.

    ``tokenizer`` is the path of a tokenizer in the tokenizers JSON format whose
    words end at white space. ``end_id`` is appended to each document; a null
    text has that id alone. Null ids come first, rows with one id are ordered
    by a hash of their text, and an empty table gives files without a segment.
    Only doc_id and text are read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = SparkContext.getOrCreate().broadcast(file.read())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value, end_id)
        part, number = TaskContext.get().partitionId(), 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def coded() -> pa.RecordBatch:
            nonlocal number
            doc_ids, ids, lengths = zip(*held, strict=True)
            blocks, sums = encode_blocks(np.concatenate(ids), encoder.vocabulary)
            row = (part, number, [*chain(*doc_ids)], np.concatenate(lengths).tolist(), sum(map(len, ids)), encoder.vocabulary, sums, blocks)
            held.clear()
            number += 1
            types = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.binary()))
            names = ("part", "segment", "doc_ids", "lengths", "n_ids", "vocabulary", "sums", "blocks")
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            start = 0
            for texts in text_slices(batch.column("text"), BYTES_AT_ONCE):
                ids, lengths = encoder.encode(texts)
                held.append((batch.column("doc_id")[start : start + len(texts)].to_pylist(), ids, lengths))
                start += len(texts)
                if sum(len(x) for _, x, _ in held) >= SEGMENT:
                    yield coded()
        if held:
            yield coded()

    order = ("doc_id", "tie")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    sorted_docs = keyed.repartitionByRange(partitions(docs.sparkSession), *order).sortWithinPartitions(*order).select("doc_id", "text")
    sorted_docs.mapInArrow(segments, _SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of each document in the files at ``path``.

    start counts the ids of all documents before it, and ids holds the
    document's own as little-endian unsigned 32-bit integers. A block whose
    checksum fails raises an error.
    """
    files = spark.read.parquet(path)
    sizes = files.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before_part = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1))
    bases = parts.select("part", F.coalesce(before_part, F.lit(0)).alias("base"))
    starts = sizes.select("part", "segment", F.coalesce(before, F.lit(0)).alias("ahead")).join(bases, "part")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, segment, doc_ids, lengths, n_ids, vocabulary, sums, blocks = (column[row].as_py() for column in batch.columns)
                ids = decode_blocks(blocks, sums, n_ids, vocabulary)
                ends = 4 * np.cumsum([0, *lengths])
                values = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.tobytes())])
                same = [pa.array(np.full(len(lengths), v, np.int32)) for v in (part, segment)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(doc_ids, pa.int64()), pa.array(ends[:-1] // 4), values.cast(pa.binary())], ["part", "segment", "doc_id", "at", "ids"])

    decoded = files.mapInArrow(documents, "part int, segment int, doc_id bigint, at bigint, ids binary")
    placed = decoded.join(F.broadcast(starts), ["part", "segment"])
    return placed.select("doc_id", (F.col("base") + F.col("ahead") + F.col("at")).alias("start"), "ids")
