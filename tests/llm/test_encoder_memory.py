import subprocess
import sys
from pathlib import Path

import logframe

# The words are random letters made up for the test; nearly all of them differ.
_ENCODE = """
import random, resource
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers
from logframe.llm import token_files
from logframe.llm.common import text_slices

letters = "abcdefghij"
tokenizer = Tokenizer(models.BPE({c: i for i, c in enumerate(letters)}, []))
tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
encoder = token_files.WordEncoder(tokenizer.to_str(), 2)
rng = random.Random(1)
texts = pa.array([" ".join("".join(rng.choices(letters, k=12)) for _ in range(400)) for _ in range(1000)])
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
for part in text_slices(texts, token_files.BYTES_AT_ONCE):
    encoder.encode(part)
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""


def test_encoding_new_words_takes_little_memory():
    done = subprocess.run([sys.executable, "-c", _ENCODE], capture_output=True, text=True, check=True, cwd=Path(logframe.__file__).parents[1])
    assert int(done.stdout) < 550


_CODE = """
import resource
import numpy as np
from logframe.llm.range_coder import decode_blocks, encode_blocks

ids = np.random.default_rng(1).integers(0, 49_000, 4_000_000).astype("<u4")
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
blocks, sums = encode_blocks(ids, 49_000)
assert (decode_blocks(blocks, sums, len(ids), 49_000) == ids).all()
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""


def test_coding_a_segment_takes_little_memory():
    done = subprocess.run([sys.executable, "-c", _CODE], capture_output=True, text=True, check=True, cwd=Path(logframe.__file__).parents[1])
    assert int(done.stdout) < 90
