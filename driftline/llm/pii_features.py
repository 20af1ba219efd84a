"""Candidate generation and segment-level feature extraction for PII detection.

Texts are tokenized in full. Any run of up to `MAX_ENTITY_TOKENS` tokens is a candidate segment if its first and
last tokens are valid entity boundaries.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftline.llm.hash_arrays import MULTIPLIER, mix_hash
from driftline.llm.pii_patterns import is_card_number

MAX_ENTITY_TOKENS = 12

# Cue words that make an entity more or less likely, grouped by class.
WORD_CLASSES = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle sr sra",
    "given": "james john robert michael william david richard thomas daniel paul peter george mary patricia jennifer "
    "linda elizabeth susan sarah karen emma laura anna alice jane hans klaus stefan ursula monika jean pierre marie "
    "sophie camille josé juan carlos luis maría maria carmen ana ahmed mohammed fatima wei yuki ivan olga priya",
    "street": "street st avenue ave road rd lane drive boulevard blvd way court straße strasse weg allee rue calle",
    "secret": "password passwd pwd passphrase secret token key apikey bearer credential passwort contraseña",
    "phone": "phone tel telephone mobile cell call fax telefon téléphone teléfono",
    "birth": "born birth dob birthday birthdate geboren né née nacido nacida",
    "identity": "ssn security passport taxpayer",
    "thing": "version order invoice ticket commit checksum sha hash isbn page chapter build serial model part",
}
_CLASS_OF = {
    word: name for name, words in WORD_CLASSES.items() for word in words.split()
}
_CLASS_WORD_CODES = pa.array([zlib.crc32(word.encode()) for word in _CLASS_OF])

# Maximum number of context tokens that a feature reads on either side of its segment.
_N_PADS = 3
_WORDS_BEFORE_TEMPLATE = 15
_MIN_CARD_DIGITS = 12
_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64)).view(np.int64)


class Tokens:
    """Token arrays for a batch of texts. Each text is surrounded by padding tokens with row index -1."""

    def __init__(self, texts: Sequence[str]) -> None:
        self._texts = texts
        self.row, self.start, self.end, word_ids, words = _tokenize(texts)
        *columns, can_start, can_end = _describe_words(words)
        self._word, self._class, self._shape, self._outline, n_digits = (
            column.take(word_ids) for column in columns
        )
        self._can_start = (can_start > 0).take(word_ids)
        self._can_end = (can_end > 0).take(word_ids)
        self._is_glued = (
            (self.start == np.roll(self.end, 1))
            & (self.row >= 0)
            & (np.roll(self.row, 1) >= 0)
        )
        self._n_pads = _cumulative_sum(self.row < 0)
        self._n_digits = _cumulative_sum(n_digits)
        self._n_spaces, self._classes = _cumulative_sum(
            ~self._is_glued
        ), _cumulative_sum(self._class)
        self._n_lower_case = _cumulative_sum(
            ~self._is_glued & (self._outline == zlib.crc32(b"a"))
        )
        self._n_wordy = _cumulative_sum(
            self._can_end & (n_digits < self.end - self.start)
        )
        powers = np.cumprod(np.full(len(self), MULTIPLIER))
        self._inverse_powers = np.cumprod(np.full(len(self), _INVERSE))
        self._shape_sums, self._outline_sums = (
            _cumulative_sum(mix_hash(2 * values + self._is_glued) * powers)
            for values in (self._shape, self._outline)
        )
        form_hashes = _hash_features(
            0, [2 * self._shape + self._is_glued, self._class, n_digits]
        )
        self._form_sums = _cumulative_sum(mix_hash(form_hashes) * powers)

    def __len__(self) -> int:
        return len(self.row)

    def extents(self) -> np.ndarray:
        """Return the [start, end) token range of each text that has at least one token."""
        return np.flatnonzero(np.diff(self.row >= 0)).reshape(-1, 2) + 1

    def firsts(self) -> np.ndarray:
        """Return the indices of tokens that can start an entity."""
        return np.flatnonzero(self._can_start)

    def surroundings(self, starts: np.ndarray) -> np.ndarray:
        """Hash each start token's context. Equal hashes imply equal candidate features, except for `words_before`."""
        is_attached = self._is_glued
        ends = np.minimum(starts + MAX_ENTITY_TOKENS, len(self) - 2)
        # The Luhn check depends on the actual digits, so salt any window with enough digits for a card number.
        salt = starts * (
            self._n_digits[ends] - self._n_digits[starts] >= _MIN_CARD_DIGITS
        )
        # Beyond the longest candidate and its preceding token, a token's form matters only if no whitespace intervenes.
        left = starts - 1 - (is_attached[starts] & is_attached[starts - 1])
        right = ends + is_attached[ends] + (is_attached[ends] & is_attached[ends + 1])
        window_hashes = (
            self._form_sums[right] - self._form_sums[left]
        ) * self._inverse_powers[starts]
        return mix_hash(
            _hash_features(
                0,
                [window_hashes, self._class[starts - 2], self._class[starts - 3], salt],
            )
        )

    def words_before(self, starts: np.ndarray) -> np.ndarray:
        """Hash the preceding bigram, the only feature that uses word identity rather than shape or class."""
        return _hash_features(
            _WORDS_BEFORE_TEMPLATE, [self._word[starts - 2], self._word[starts - 1]]
        )

    def candidates(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last token indices of each candidate segment that begins at one of `starts`."""
        first = np.repeat(starts, MAX_ENTITY_TOKENS)
        last = np.minimum(
            first + np.tile(np.arange(MAX_ENTITY_TOKENS), len(starts)), len(self) - 1
        )
        is_valid = self._can_end[last] & (self._n_pads[last + 1] == self._n_pads[first])
        return first[is_valid], last[is_valid]

    def features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return one row of hashed features per segment."""

        def range_sum(prefix_sums: np.ndarray, offset: int = 0) -> np.ndarray:
            return prefix_sums[last + 1] - prefix_sums[first + offset]

        shape = (
            range_sum(self._shape_sums, 1) * self._inverse_powers[first]
            + self._shape[first]
        )
        coarse_shape = (
            range_sum(self._outline_sums, 1) * self._inverse_powers[first]
            + self._outline[first]
        )
        n_digits = range_sum(self._n_digits)
        n_words = range_sum(self._n_wordy)
        n_spaces = range_sum(self._n_spaces, 1)
        luhn_status = np.zeros(len(first), np.int64)
        for idx in np.flatnonzero(
            (n_digits >= _MIN_CARD_DIGITS) & (n_digits <= 19) & (n_words == 0)
        ):
            text = self._texts[self.row[first[idx]]]
            luhn_status[idx] = 1 + is_card_number(
                text[self.start[first[idx]] : self.end[last[idx]]]
            )

        left_cues = [self._class[first - distance] for distance in (1, 2, 3)]
        nearest_cue = np.where(
            left_cues[0] != 0,
            left_cues[0],
            np.where(left_cues[1] != 0, left_cues[1], left_cues[2]),
        )
        attached_left = self._is_glued[first]
        attached_right = self._is_glued[last + 1]
        templates = [
            [np.zeros_like(first)],
            [shape],
            [coarse_shape],
            [coarse_shape, nearest_cue],
            [nearest_cue, np.minimum(n_words, 3), np.minimum(n_digits, 1)],
            [np.minimum(n_digits, 24), np.minimum(n_words, 3)],
            [luhn_status],
            [luhn_status, coarse_shape],
            [n_words, n_spaces],
            [range_sum(self._classes), range_sum(self._n_lower_case, 1)],
            [self._shape[first], self._class[first]],
            [self._shape[last], self._class[last]],
            [
                self._outline[first],
                (last > first) * (self._outline[first + 1] + self._is_glued[first + 1]),
            ],
            [
                self._outline[last],
                (last > first) * (self._outline[last - 1] + self._is_glued[last]),
            ],
            [self._word[first - 2], self._word[first - 1]],
            [left_cues[0], left_cues[1], self._outline[first - 1]],
            [
                attached_left * self._outline[first - 1],
                attached_left * self._is_glued[first - 1] * self._outline[first - 2],
            ],
            [
                attached_right * self._outline[last + 1],
                attached_right * self._is_glued[last + 2] * self._outline[last + 2],
            ],
        ]
        return np.stack(
            [_hash_features(idx, parts) for idx, parts in enumerate(templates, 1)]
        ).T


def factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning each value's group ID and the index of one representative per group."""
    encoded = values.dictionary_encode()
    group_ids = encoded.indices.to_numpy().astype(np.int64)
    sample_indices = np.empty(len(encoded.dictionary), np.int64)
    sample_indices[group_ids] = np.arange(len(values))
    return group_ids, sample_indices


def _tokenize(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Return the row, start, end and word ID of each token, including padding, along with the vocabulary.

    A token is a run of alphanumeric characters, or any other single non-whitespace character.
    """
    joined = " ".join([*texts, ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    counts = np.bincount(code_points)
    type_lookup = np.zeros(len(counts), np.int8)
    alphabet = np.flatnonzero(counts)
    type_lookup[alphabet] = [
        2 if char.isalnum() else not char.isspace() for char in map(chr, alphabet)
    ]
    char_types = type_lookup.take(code_points)
    in_token = char_types > 0
    continues_token = (char_types == 2) & (np.roll(char_types, 1) == 2)
    start, end = (
        np.flatnonzero(in_token & ~continues_token),
        np.flatnonzero(in_token & ~np.roll(continues_token, -1)) + 1,
    )

    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    token_offsets = start.searchsorted(text_offsets)
    pad_indices = np.repeat(token_offsets, _N_PADS)
    row = np.insert(
        np.repeat(np.arange(len(texts)), np.diff(token_offsets)), pad_indices, -1
    )
    start, end = np.insert(start, pad_indices, len(joined)), np.insert(
        end, pad_indices, len(joined)
    )

    buffers = [
        None,
        pa.py_buffer(code_points.itemsize * _cumulative_sum(end - start)),
        pa.py_buffer(code_points[in_token]),
    ]
    word_ids, sample_indices = factorize(
        pa.Array.from_buffers(pa.large_binary(), len(row), buffers)
    )
    words = [
        joined[left:right]
        for left, right in zip(
            start[sample_indices].tolist(), end[sample_indices].tolist()
        )
    ]
    return row, start - text_offsets[row], end - text_offsets[row], word_ids, words


def _describe_words(words: list[str]) -> np.ndarray:
    """Return a matrix with one column of `_describe` features per word.

    Most words are alphabetic and have no word class. Among these, all lowercase words differ only in their word
    hash, as do other words with the same casing and length, so features are computed once per group.
    """
    word_hashes = _map_to_array(
        zlib.crc32, " ".join(words).lower().encode().split(b" ")
    )
    may_have_class = pc.is_in(word_hashes, _CLASS_WORD_CODES).to_numpy(
        zero_copy_only=False
    )
    is_plain = (_map_to_array(str.isalpha, words) > 0) & ~may_have_class
    group_keys = np.where(is_plain, 0, -1 - np.arange(len(words)))
    cased_indices = np.flatnonzero(is_plain & (_map_to_array(str.islower, words) == 0))
    cased = [words[idx] for idx in cased_indices.tolist()]
    group_keys[cased_indices] = (
        4 * _map_to_array(len, cased)
        + 2 * _map_to_array(str.isupper, cased)
        + _map_to_array(str.istitle, cased)
    )
    group_ids, sample_indices = factorize(pa.array(group_keys))
    columns = np.array(
        [_describe(words[idx]) for idx in sample_indices.tolist()]
    ).T.take(group_ids, axis=1)
    columns[0] = word_hashes
    return columns


def _describe(token: str) -> tuple[int, ...]:
    """Return a token's word, class, shape and coarse shape hashes, digit count, and entity start and end flags."""
    n_digits = 0 if token.isalpha() else sum(map(str.isdigit, token))
    if not token.isalnum():
        shape = coarse_shape = token
    elif n_digits == len(token):
        coarse_shape = "9"
        shape = f"9x{min(n_digits, 20)}{'+' if n_digits == 3 and token > '255' else ''}"
    else:
        case = (
            "A"
            if token.isupper()
            else "a" if token.islower() else "Aa" if token.istitle() else "aA"
        )
        is_long = len(token) >= 16 and (n_digits > 0 or case in ("A", "aA"))
        coarse_shape = "long" if is_long else "a9" if n_digits else case
        shape = f"{coarse_shape} {case} {min(len(token) // 4, 12) if n_digits or is_long else ''}"
    features = (token.lower(), _CLASS_OF.get(token.lower(), ""), shape, coarse_shape)
    hashes = map(zlib.crc32, map(str.encode, features))
    return *hashes, n_digits, token.isalnum() or token in ("+", "("), token.isalnum()


def _map_to_array(function: Callable[..., int], items: Sequence) -> np.ndarray:
    return np.fromiter(map(function, items), np.int64, len(items))


def _cumulative_sum(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def _hash_features(template_id: int, parts: list[np.ndarray]) -> np.ndarray:
    hashes = np.array([template_id], np.int64)
    for part in parts:
        hashes = mix_hash(hashes) + part
    return hashes
