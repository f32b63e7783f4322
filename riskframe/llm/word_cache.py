"""Word-level caching for tokenizers that encode each word independently of its context."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from riskframe.llm.ragged import to_list_array

# Lookup time is proportional to the cache size, so amortize it over batches of this much text.
WORD_BATCH_BYTES = 4 * 1024 * 1024

MAX_CACHE_BYTES = 24 * 1024 * 1024

_NEW_WORDS_PER_BATCH = 20_000


class WordCache:
    """A size-bounded cache of token IDs for the first words seen, which include the frequent ones."""

    def __init__(self, encode_words: Callable[[list[str]], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token IDs for each text, given as a list of words."""
        n_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self._words, texts.flatten()])
        )
        words = dict_encoded.dictionary
        id_chunks = [self._ids]
        for start in range(n_cached, len(words), _NEW_WORDS_PER_BATCH):
            id_chunks.append(
                self._encode_words(
                    words[start : start + _NEW_WORDS_PER_BATCH].to_pylist()
                )
            )
        token_ids = pa.concat_arrays(id_chunks)
        if words.nbytes + token_ids.nbytes <= MAX_CACHE_BYTES:
            self._words, self._ids = words, token_ids
        ids_by_word = token_ids.take(dict_encoded.indices[n_cached:])
        word_offsets = texts.offsets.to_numpy() - texts.offsets[0].as_py()
        return to_list_array(
            np.take(ids_by_word.offsets.to_numpy(), word_offsets), ids_by_word.values
        )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[bytes], T], content: bytes
) -> Callable[[], T]:
    """Return a getter that lazily calls `factory(content)` and reuses it across a worker's tasks."""
    broadcast_state = spark.sparkContext.broadcast({"content": content})

    def get_or_create() -> T:
        cache = broadcast_state.value
        if "built" not in cache:
            cache["built"] = factory(cache["content"])
        return cache["built"]

    return get_or_create
