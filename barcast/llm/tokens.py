"""Corpus tokenization with a per-worker cache, so that repeated words are not tokenized again."""

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barcast.llm.arrays import lengths_to_offsets, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# When its cache exceeds this size, a worker evicts the most recently added half, which holds the rarer words.
MEMO_BYTES = 96 << 20

_WORDS_PER_CALL = 20_000
_IDS = pa.list_(pa.uint32())


def default_tokenizer_path() -> str:
    """Return the path of the default vocabulary file, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class TextEncoder:
    """Encodes texts without special tokens.

    If the tokenizer drops whitespace and never merges across it, texts are encoded word by word and each word's token
    ids are cached. Otherwise, the full texts are passed to the tokenizer.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], _IDS)
        probe = " It's a  test,\tof\r\n1 2\x0b-\x0c- "
        self._goes_by_words = (
            self._ids_of([probe]).flatten() == self._ids_of(probe.split()).flatten()
        )
        plain_words = [string.ascii_lowercase, "a", "the"]
        self._keeps_plain_words = self._goes_by_words and self._ids_of(
            plain_words
        ) == self._model_ids_of(plain_words)

    def _ids_of(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
            _IDS,
        )

    def _model_ids_of(self, words: list[str]) -> pa.ListArray:
        """Tokenize words that need no normalisation or splitting. Calling the model directly is three times as fast."""
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [[token.id for token in tokenize(word)] for word in words], _IDS
        )

    def _learn(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.and_(
            pc.match_substring_regex(words, "^[a-z]+$"), self._keeps_plain_words
        ).to_numpy(False)
        other_words = words.filter(~is_plain).to_pylist()
        plain_words = words.filter(is_plain).to_pylist()
        ids = pa.concat_arrays(
            [self._ids_of(other_words), self._model_ids_of(plain_words)]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _recall(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, tokenizing only cache misses. The cache grows without being copied."""
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cached_ids = self._ids.filter(vocab_indices >= 0)
        positions = np.full(len(vocabulary), -1)
        positions[vocab_indices[vocab_indices >= 0]] = np.arange(len(cached_ids))
        new_words = vocabulary.filter(positions < 0)
        positions[positions < 0] = len(cached_ids) + np.arange(len(new_words))
        batches = [
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        new_ids = [self._learn(batch) for batch in batches]
        self._words = pa.chunked_array([*self._words.chunks, *batches], pa.string())
        self._ids = pa.chunked_array([*self._ids.chunks, *new_ids], _IDS)
        return (
            pa.chunked_array([*cached_ids.chunks, *new_ids], _IDS)
            .combine_chunks()
            .take(positions)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text. A null text has no tokens."""
        if not self._goes_by_words:
            ids = self._ids_of(texts.fill_null("").to_pylist())
            return ids.flatten().to_numpy(), lengths_to_offsets(
                ids.value_lengths().to_numpy()
            )
        words = split_words(texts.cast(pa.string()))
        ids = self._recall(words.vocabulary).take(words.codes)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[words.offsets],
        )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a driver-local vocabulary file to the executors, for use with :func:`get_worker_encoder`."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"definition": file.read()})


def get_worker_encoder(tokenizer_broadcast: Broadcast) -> TextEncoder:
    """Return this worker's encoder. It is stored on the broadcast value so that later tasks reuse its word cache."""
    if "encoder" not in tokenizer_broadcast.value:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer_broadcast.value["encoder"] = TextEncoder(
            tokenizer_broadcast.value["definition"]
        )
    return tokenizer_broadcast.value["encoder"]
