"""Encode texts as token ids using a Hugging Face ``tokenizers`` definition."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tilegrid.llm.arrays import lengths_to_offsets
from tilegrid.llm.texts import WordCache

_WORDS_PER_CALL = 256
# Detects whether a tokenizer is sensitive to whitespace or case, or merges punctuation into words.
_PROBE_TEXT = " It's  42.5%\tOF\nThe\x0bcafé,\x0c(or\r\nso) Then. again!\n\n".encode()
_PUNCTUATION = b".,!?;:"


class Encoder:
    """Encodes full texts without special tokens and appends ``end_id`` to each.

    Some tokenizers drop whitespace, fold case and split off punctuation. For those, a text's ids
    are the concatenated ids of its words, so each distinct word is encoded once and cached, which
    is many times faster.

    Args:
        definition: The tokenizer serialized as JSON. Truncation and padding are disabled.

    Attributes:
        dtype: ``uint16`` if every token id fits, otherwise ``uint32``.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        if not 0 <= end_id < 2**32:
            raise ValueError("end_id must fit an unsigned 32-bit integer")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.dtype = np.dtype(
            np.uint16 if max(end_id, *vocabulary.values()) < 2**16 else np.uint32
        )
        self._end = np.array([end_id], self.dtype).tobytes()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._word_ids = WordCache(self._encode_words)
        self._half_ids = WordCache(self._encode_halves)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            _PROBE_TEXT,
            *(f"{token} a{token}.".encode() for token in added_tokens),
        ]
        self._by_word = self._encode_by_word(probes) == self._encode_whole(probes)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        lengths = np.array([len(ids) // self.dtype.itemsize + 1 for ids in encoded])
        return np.frombuffer(self._end.join([*encoded, b""]), self.dtype), lengths

    def _encode_whole(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, self.dtype).tobytes() for encoding in encodings]

    def _encode_by_word(self, texts: list[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids = self._word_ids(words.dictionary)
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(words.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        parts = pa.array(
            chain.from_iterable(map(_split_trailing_punctuation, words)), pa.binary()
        ).dictionary_encode()
        ids = self._half_ids(parts.dictionary).take(parts.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(range(0, len(ids) + 1, 2), ids), b""
        )

    def _encode_halves(self, parts: list[bytes]) -> pa.Array:
        ids = dict(
            _encode_in_batches(
                self._encode_letters, list(filter(_is_alphabetic, parts))
            )
        )
        ids.update(
            _encode_in_batches(
                self._encode_any, [part for part in parts if part not in ids]
            )
        )
        return pa.array([ids[part] for part in parts], pa.binary())

    def _encode_letters(self, words: list[bytes]) -> list[bytes]:
        """Encode alphabetic words, as a single text if the vocabulary has end-of-word markers."""
        [ids] = self._encode_whole([b" ".join(words)])
        end_offsets = (
            np.flatnonzero(self._ends_word[np.frombuffer(ids, self.dtype)]) + 1
        )
        if len(end_offsets) != len(words):
            return self._encode_any(words)
        return self._cut(ids, np.diff(end_offsets, prepend=0))

    def _encode_any(self, words: list[bytes]) -> list[bytes]:
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(words)
        )
        return self._cut(np.array(encoding.ids, self.dtype).tobytes(), lengths)

    def _cut(self, ids: bytes, lengths: np.ndarray) -> list[bytes]:
        offsets = lengths_to_offsets(lengths * self.dtype.itemsize).tolist()
        return [ids[start:end] for start, end in pairwise(offsets)]


def _split_trailing_punctuation(word: bytes) -> tuple[bytes, bytes]:
    """Split a word into its lowercase stem and trailing punctuation if the stem is alphabetic."""
    stem = word.rstrip(_PUNCTUATION)
    return (stem.lower(), word[len(stem) :]) if _is_alphabetic(stem) else (word, b"")


def _is_alphabetic(word: bytes) -> bool:
    return word.isalpha() or word.decode(errors="replace").isalpha()


def _encode_in_batches(
    encode: Callable, words: list[bytes]
) -> Iterator[tuple[bytes, bytes]]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        yield from zip(batch, encode(batch), strict=True)
