"""Byte-level BPE vocabularies in tiktoken's rank file format."""

import base64
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession

from tallyhouse.llm import batches

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# GPT-2 pre-tokenization pattern. The non-capturing group lets the common cases match in one step.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# tiktoken's regex engine overflows its stack at about a million consecutive whitespace characters.
_MAX_SPACES = 500_000
_SPACES = re.compile(rf"\s{{1000,{_MAX_SPACES}}}")


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class BytePairVocabulary:
    """A BPE vocabulary that is loaded on the driver and broadcast, so executors don't need a copy of the file."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ):
        lines = Path(path or get_tokenizer_path(DEFAULT_FILE)).read_bytes().splitlines()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        self.size = max(ranks.values()) + 1
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._pattern = pattern

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=self._pattern,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

    @cached_property
    def tokens(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by token id."""
        tokens_by_rank = {rank: token for token, rank in self._ranks.value.items()}
        return pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(self.size)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset followed by the final end offset.

        Special tokens are not recognized. Each text is encoded in a single call unless it has more than
        500,000 consecutive whitespace characters, in which case a token boundary is forced every 500,000.
        """
        encoded = [self._encode(text) for text in texts.to_pylist()]
        return np.concatenate(encoded).view(np.int32), batches.sizes_to_offsets(
            [len(token_ids) for token_ids in encoded]
        )

    def _encode(self, text: str) -> np.ndarray:
        whitespace_runs = _SPACES.finditer(text) if len(text) > _MAX_SPACES else ()
        split_points = [
            0,
            *(run.end() for run in whitespace_runs if len(run[0]) == _MAX_SPACES),
            len(text),
        ]
        chunks = (text[start:end] for start, end in zip(split_points, split_points[1:]))
        return np.concatenate(
            [
                self._encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]
        )
