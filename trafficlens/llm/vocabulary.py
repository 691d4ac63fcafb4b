"""Tokenizer file resolution and per-worker caches for state derived from those files."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable
from pathlib import Path
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from trafficlens.llm.buffers import unflatten, flatten

State = TypeVar("State")

# Token ids are stored as little-endian unsigned integers of this many bytes.
ID_BYTES = 4

# A worker's cache evicts half of its entries when it exceeds either limit.
CACHE_WORDS = 500_000
CACHE_BYTES = 32 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class WorkerSingleton(Generic[State]):
    """An object built lazily once per Python worker from broadcast arguments and reused across tasks.

    Executors therefore need no local tokenizer files. New or restarted workers rebuild the object.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., State], *arguments: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> State:
        """Return this worker's instance, which is cached in its copy of the broadcast and released with it."""
        worker_cache = self._shared.value
        if "state" not in worker_cache:
            # A previous job's broadcast is released by now, but reference cycles may keep its instance alive.
            gc.collect()
            worker_cache["state"] = self._build(*worker_cache["arguments"])
        return worker_cache["state"]


class WordCache:
    """Memoizes a vectorized function that maps an array of distinct words to one value per word."""

    def __init__(
        self,
        compute: Callable[[pa.BinaryArray], pa.Array],
        max_words: int = CACHE_WORDS,
    ) -> None:
        self._compute = compute
        self._max_words = max_words
        self._words = pa.array([], pa.binary())
        self._values = compute(self._words)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, words: pa.BinaryArray) -> pa.Array:
        """Return the value for each word, computing only cache misses. ``words`` may contain duplicates."""
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        codes = encoded.indices.to_numpy()[n_cached:]
        values = pa.concat_arrays(
            [self._values, self._compute(encoded.dictionary[n_cached:])]
        )
        use_counts = np.bincount(codes, minlength=len(values))
        use_counts[:n_cached] += self._uses
        self._words, self._values, self._uses = encoded.dictionary, values, use_counts
        while (
            len(self._words) > self._max_words
            or self._words.nbytes + self._values.nbytes > CACHE_BYTES
        ):
            self._forget_rarer_half()
        return values.take(codes)

    def _forget_rarer_half(self) -> None:
        keep_indices = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._words, self._values = self._words.take(keep_indices), self._values.take(
            keep_indices
        )
        self._uses = self._uses[keep_indices]


def split_into_words(
    texts: pa.BinaryArray, find_word_starts: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts at the byte offsets returned by ``find_word_starts``, preserving every byte.

    Returns the words and their offsets: the index of each text's first word, followed by the total word count.
    """
    data, offsets = flatten(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_word_starts(data)] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten(data, boundaries), np.searchsorted(boundaries, offsets)
