"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from driftline.llm.texts import ColumnMap, rows_to_columns, decoded, map_texts

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
_MAX_CACHED_WORD_BYTES = 32


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int,
    cached_words: int = 0,
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split into pieces of `max_length`; only the last may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start`, `length`, and `ids` as bytes of `ID_TYPE`. A null or empty text
    yields one piece containing only `eos_id`. Rows with a null or duplicate id each get their own pieces, and other
    columns are ignored. The tokenizer file, in `tokenizers` format, is read on the driver and broadcast.

    If the tokenizer drops whitespace, lowercases and splits on punctuation, words can be encoded independently.
    In that case, set `cached_words` to cache the ids of up to that many words per worker, which is several times faster.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if cached_words and not _supports_word_level_encoding(definition):
        raise ValueError(
            "cached_words needs a tokenizer that drops white space and case and splits off punctuation"
        )
    # Workers reuse a broadcast value across tasks, so the encoder stored in it is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize

    def tokenize_batch(texts: list[bytes], _: pa.RecordBatch) -> ColumnMap:
        state = broadcast_state.value
        if "encoder" not in state:
            tokenizer = _load_tokenizer(state["definition"])
            state["encoder"] = (
                _CachedWordEncoder(tokenizer, cached_words)
                if cached_words
                else _TextEncoder(tokenizer)
            )
        pieces = []
        for row_idx, text_ids in enumerate(state["encoder"].encode(texts)):
            ids = text_ids + eos_bytes
            for piece_idx, start in enumerate(
                range(0, len(ids) // id_size, max_length)
            ):
                piece_ids = ids[start * id_size : (start + max_length) * id_size]
                pieces.append(
                    (row_idx, piece_idx, start, len(piece_ids) // id_size, piece_ids)
                )
        return rows_to_columns(pieces, ["row", "piece", "start", "length", "ids"])

    return map_texts(
        docs.select("doc_id", "text"),
        tokenize_batch,
        "piece int, start bigint, length bigint, ids binary",
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: bytes) -> list[int]:
    """Encode one text per call, so a task uses a single core and holds only one text's tokens at a time."""
    return tokenizer.encode_batch_fast([decoded(text)], add_special_tokens=False)[0].ids


def _supports_word_level_encoding(definition: str) -> bool:
    probe = [b" One two,\n\nthree's\t4  \r\x0b\x0c(five) SIX., unheardofly."]
    return _CachedWordEncoder(_load_tokenizer(definition), 1).encode(
        probe
    ) == _TextEncoder(_load_tokenizer(definition)).encode(probe)


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        return [
            np.array(_encode_text(self._tokenizer, text), ID_TYPE).tobytes()
            for text in texts
        ]


class _CachedWordEncoder:
    """Caches token ids per word and encodes cache misses in batches, joined by a special separator token."""

    def __init__(self, tokenizer: Tokenizer, capacity: int) -> None:
        tokenizer.add_special_tokens(["\n"])
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._separator = tokenizer.token_to_id("\n")
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        words_by_text = [text.split() for text in texts]
        ids_by_text = [list(map(self._known.get, words)) for words in words_by_text]
        misses_by_text = [
            [i for i, ids in enumerate(word_ids) if ids is None]
            for word_ids in ids_by_text
        ]
        new_entries = self._encode_words(
            {
                words[i]
                for words, misses in zip(words_by_text, misses_by_text)
                for i in misses
            }
        )
        for words, word_ids, misses in zip(words_by_text, ids_by_text, misses_by_text):
            for i in misses:
                word_ids[i] = new_entries[words[i]]

        self._known.update(
            entry
            for entry in new_entries.items()
            if len(entry[0]) <= _MAX_CACHED_WORD_BYTES
        )
        # Evict the newest entries first, since frequent words tend to be cached early.
        while len(self._known) > self._capacity:
            self._known.popitem()
        return list(map(b"".join, ids_by_text))

    def _encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Encode words by stem and suffix, as many differ from a cached word only by case or a trailing period or comma."""
        parts = {word: _split_stem_and_suffix(word) for word in words}
        ids = {
            part: self._known.get(part)
            for part in set(chain.from_iterable(parts.values()))
        }
        remaining_parts = []
        for part in [part for part, cached_ids in ids.items() if cached_ids is None]:
            if part.isalpha():
                # Lowercase ASCII letters need no normalization or pre-tokenization, so call the model directly.
                part_ids = [token.id for token in self._model.tokenize(part.decode())]
                ids[part] = struct.pack(f"<{len(part_ids)}I", *part_ids)
            else:
                remaining_parts.append(part)
        for batch in batched(remaining_parts, _WORDS_PER_CALL):
            ids.update(zip(batch, self._encode_together(batch), strict=True))
        return {word: ids[stem] + ids[suffix] for word, (stem, suffix) in parts.items()}

    def _encode_together(self, words: Sequence[bytes]) -> list[bytes]:
        ids = np.array(
            _encode_text(self._tokenizer, b"\n".join([b"", *words, b""])), ID_TYPE
        )
        offsets = (np.flatnonzero(ids == self._separator) * ids.itemsize).tolist()
        data = ids.tobytes()
        return [
            data[start + ids.itemsize : end] for start, end in zip(offsets, offsets[1:])
        ]


def _split_stem_and_suffix(word: bytes) -> tuple[bytes, bytes]:
    stem = word.rstrip(b".,")
    if not stem[-1:].isalpha():
        return word, b""
    return stem.lower() if stem.isalpha() else stem, word[len(stem) :]
