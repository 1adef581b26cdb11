"""Tokenize documents into chunks of token ids that each fit in one training sequence."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, posexplode
from tokenizers import AddedToken, Tokenizer

from skyledger.llm.batches import BatchFunction, map_text_batches_with_state
from skyledger.llm.words import RaggedArray, prefix_sums, split_words

ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 1_000_000
_WORD_BATCH_SIZE = 32
_PROBE_TEXT = " It's  twelve\n\n12,\tok?\r\nok ? "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    id_bytes: int = ID_TYPE.itemsize,
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    Each text is tokenized in full without special tokens, and ``eos_id`` is appended. Documents longer than
    ``max_length`` are split into full chunks plus a remainder. A null or empty text yields only ``eos_id``. Every row
    is tokenized regardless of its id, and other columns are ignored. The tokenizer's JSON file is read on the driver
    and broadcast, so executors do not need a copy. ``ids`` holds packed unsigned little-endian integers;
    ``id_bytes=2`` halves its size and supports up to 65,536 token ids.
    """
    if max_length < 1:
        raise ValueError("a piece holds at least one token")
    id_type = np.dtype(f"<u{id_bytes}")
    if (
        max(eos_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
        > np.iinfo(id_type).max
    ):
        raise ValueError(f"the ids do not fit into {id_bytes} bytes")
    spark = documents.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def make_batch_tokenizer() -> BatchFunction:
        encoder = Encoder(tokenizer_json.value)
        eos_bytes = np.array(eos_id, id_type).tobytes()
        chunk_size = max_length * id_bytes

        def tokenize_batch(texts: pa.Array) -> pa.Array:
            encoded_docs = (
                ids.astype(id_type, copy=False).tobytes() + eos_bytes
                for ids in encoder.encode(texts)
            )
            chunks = [
                [ids[i : i + chunk_size] for i in range(0, len(ids), chunk_size)]
                for ids in encoded_docs
            ]
            return pa.array(chunks, pa.list_(pa.binary()))

        return tokenize_batch

    chunks = posexplode(
        map_text_batches_with_state(
            spark, "text", "array<binary>", make_batch_tokenizer
        )
    ).alias("piece", "ids")
    return documents.select("doc_id", chunks).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        (length("ids") / id_bytes).cast("long").alias("length"),
        "ids",
    )


class Encoder:
    """Encode texts to token ids, with a per-word cache where the tokenizer allows it.

    If the tokenizer discards whitespace, a word's ids do not depend on its context. Each distinct word is then
    tokenized once and stored in a bounded cache, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.goes_by_words = self._ids(_PROBE_TEXT) == [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]
        if self.goes_by_words:
            # Words never contain newlines, so a dedicated newline token can delimit words batched into one call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if not self.goes_by_words:
            rows = [np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()]
            return RaggedArray(
                np.concatenate(rows), prefix_sums([len(row) for row in rows])
            )
        vocabulary, words = split_words(texts)
        ids = self._of_words(vocabulary).take(words.values)
        return RaggedArray(
            ids.values.to_numpy().astype(ID_TYPE, copy=False),
            ids.offsets.to_numpy()[words.bounds],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _of_words(self, vocabulary: pa.Array) -> pa.ListArray:
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        vocabulary = vocabulary.cast(pa.string())
        # Build the hash table from the batch vocabulary, since it is smaller than the cache.
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._words) + np.arange(is_cache_miss.sum())
        self._learn(vocabulary.filter(is_cache_miss))
        return self._word_ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        word_strings = words.to_numpy(zero_copy_only=False)
        flat_ids = []
        for start in range(0, len(word_strings), _WORD_BATCH_SIZE):
            flat_ids += self._ids(
                "\n".join(word_strings[start : start + _WORD_BATCH_SIZE]) + "\n"
            )
        ids = np.array(flat_ids, np.uint32)
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        ids_per_word = RaggedArray(
            ids, np.concatenate([[0], np.flatnonzero(is_delimiter) + 1])
        ).where(~is_delimiter)
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = pa.concat_arrays([self._word_ids, ids_per_word.to_arrow()])
