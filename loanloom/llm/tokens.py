"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanloom.llm.frames import select_texts
from loanloom.llm.words import lengths_to_offsets, concat_ranges, iter_row_chunks
from loanloom.workers import share

# Cached words are rehashed for every chunk of text, so chunks are larger than usual.
_CHUNK_BYTES = 4 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Texts per tokenizer call. Bounds memory, since encodings are far larger than the ids they contain.
_ENCODE_BATCH_SIZE = 1_000


@dataclass(frozen=True)
class Tokenization:
    """A ``tokenizers`` file path and the end-of-document token id. The file is read once and sent to the executors.

    Set ``by_word`` if the tokenizer drops whitespace and no token spans it. Each distinct word is then
    tokenized once per worker, which gives the same ids several times faster. A worker evicts the less frequently used
    half of its cache when the words and their ids exceed ``cache_bytes``; lookups need several times that much memory.
    """

    path: str
    end_id: int = 0
    by_word: bool = False
    cache_bytes: int = 32 << 20


def tokenize_and_split(
    documents: DataFrame,
    tokenization: Tokenization,
    max_length: int,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and optionally ``ids``.

    The end id is appended to every document, so a null or empty text yields one piece of length 1. Only documents
    longer than ``max_length`` are split. The checksum is computed over the ids as little-endian uint32 values.
    Invalid UTF-8 bytes are treated as the replacement character.
    """
    definition = share(
        documents.sparkSession, Path(tokenization.path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value, tokenization.cache_bytes)
        encode = encoder.encode_by_word if tokenization.by_word else encoder.encode
        for chunk in iter_row_chunks(batches, _CHUNK_BYTES):
            id_lists = encode(chunk["text"].fill_null(""))
            counts = id_lists.value_lengths().to_numpy().astype(np.int64) + 1
            ids = np.insert(
                id_lists.flatten().to_numpy(),
                np.cumsum(counts - 1),
                tokenization.end_id,
            ).astype("<u4")
            n_pieces = -(-counts // max_length)
            doc_idx = np.repeat(np.arange(len(counts)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(counts[doc_idx] - piece_idx * max_length, max_length)
            offsets = lengths_to_offsets(lengths)
            columns = {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * max_length,
                "length": lengths,
                "ids_crc32": pa.array(
                    map(zlib.crc32, np.split(ids, offsets[1:-1])), pa.int64()
                ),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    return (
        select_texts(documents, id_col, text_col)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(tokenize_partition, schema)
    )


class Encoder:
    """Encodes texts as lists of token ids."""

    def __init__(
        self, definition: str, cache_bytes: int = Tokenization.cache_bytes
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._cache_bytes = cache_bytes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.empty(0, dtype=np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Tokenize each text directly, without the word cache."""
        id_batches = [self._ids[:0]]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = (
                texts[start : start + _ENCODE_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_batches)

    def encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        """Tokenize only uncached words, then encode each text by concatenating the ids of its words."""
        if self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget_rare_words()
        word_lists = pc.ascii_split_whitespace(texts)
        n_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, word_lists.flatten().cast(pa.string())]
        ).dictionary_encode()
        word_idx = dict_array.indices[n_cached:].to_numpy()
        self._words = dict_array.dictionary
        self._ids = pa.concat_arrays([self._ids, self.encode(self._words[n_cached:])])
        self._uses = np.pad(self._uses, (0, len(self._ids) - n_cached)) + np.bincount(
            word_idx, minlength=len(self._ids)
        )

        ids_per_word = self._ids.take(word_idx)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
        )

    def _forget_rare_words(self) -> None:
        keep_idx = np.argsort(self._uses)[len(self._uses) // 2 + 1 :]
        self._words, self._ids, self._uses = (
            self._words.take(keep_idx),
            self._ids.take(keep_idx),
            self._uses[keep_idx],
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, cache_bytes: int) -> Encoder:
    """Return the worker's cached encoder. It is single-threaded because Spark already runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, cache_bytes)
