"""Split texts into sentences of normalised words, encoded for vectorised operations."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilegrid.llm.arrays import (
    expand_run_lengths,
    lengths_to_offsets,
    run_offsets,
    to_list,
)

# Longer sentences are split so that unpunctuated text is handled like any other text.
MAX_SENTENCE_WORDS = 16
# Longer words are also split. The kernel uses about 200 bytes per letter of the current word.
MAX_WORD_LETTERS = 64
MIN_PART_LETTERS = 3

_SENTENCE_BREAK = "\0"
_SPACED_LETTERS_PATTERN = re.compile(r" \w \w(?: \w)+\b")
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# Allow only letters and leetspeak characters inside the word, to exclude addresses and keys.
_OBFUSCATED_WORD_PATTERN = r"^\pP*\pL*[{0}][\pL{0}]*\pP*$".format(
    "".join(_LEETSPEAK_MAP)
)


class Sentences:
    """A batch of texts split into sentences, stored as word sets. Every text has at least one.

    Words are whitespace-delimited tokens, lowercased and stripped of non-letters. Three or more
    consecutive single characters are merged, as in "s p a m". Non-letters inside a token may be
    obfuscation or separators, so "eggs/spam" yields both the joined word and its parts. Leetspeak
    is decoded too, so "5p4m" also yields "spam".

    Args:
        keywords: Words to match even when they are split by spaces, as in "sp am".

    Attributes:
        words: The distinct words.
        text_offsets: The index of each text's first sentence, followed by the total sentence count.
    """

    def __init__(self, texts: list[bytes], keywords: Sequence[str] = ()) -> None:
        token_lists = pc.utf8_split_whitespace(
            pa.array(map(_mark_sentence_breaks, texts), pa.string())
        )
        tokens = token_lists.flatten().dictionary_encode()
        variants = _expand_token_variants(tokens.dictionary)
        keywords = pa.array(keywords, pa.string())
        encoded_words = pa.concat_arrays(
            [variants.flatten(), keywords]
        ).dictionary_encode()
        self.words = encoded_words.dictionary
        self._spellings = to_list(encoded_words.dictionary)
        token_ids = tokens.indices.to_numpy()
        token_word_ids = pa.ListArray.from_arrays(
            variants.offsets, encoded_words.indices
        ).take(token_ids)
        word_ids = token_word_ids.flatten().to_numpy()
        token_starts = token_word_ids.offsets.to_numpy()[:-1]
        break_offsets = token_starts[
            token_ids == tokens.dictionary.index(_SENTENCE_BREAK).as_py()
        ]
        _, positions = expand_run_lengths(np.diff(break_offsets, append=len(word_ids)))
        sentence_ids = np.cumsum(positions % MAX_SENTENCE_WORDS == 0) - 1
        first_tokens = lengths_to_offsets(token_lists.value_lengths().to_numpy())[:-1]
        self.text_offsets = np.append(
            sentence_ids[token_starts[first_tokens]], sentence_ids[-1] + 1
        )
        match_starts, match_ids = _find_split_words(self.words, word_ids, keywords)
        pairs = np.sort(
            np.append(
                sentence_ids << 32 | word_ids,
                sentence_ids[match_starts] << 32 | match_ids,
            )
        )
        pairs = pairs[run_offsets(pairs)[:-1]]
        self._members = pairs & (2**32 - 1)
        self._offsets = run_offsets(pairs >> 32)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the distinct words of each sentence."""
        return np.add.reduceat(word_values[self._members], self._offsets[:-1])

    def words_of(self, start: int, end: int) -> list[str]:
        """Return the sorted distinct words of the sentences in ``[start, end)``."""
        word_ids = set(
            self._members[self._offsets[start] : self._offsets[end]].tolist()
        )
        return sorted(filter(None, map(self._spellings.__getitem__, word_ids)))


def _find_split_words(
    words: pa.Array, word_ids: np.ndarray, keywords: pa.Array
) -> np.ndarray:
    """Return the start offset and word id of each keyword split across consecutive words."""
    prefixes = {word[:end] for word in to_list(keywords) for end in range(1, len(word))}
    prefixes = pa.array(list(prefixes), pa.string())
    starts = np.flatnonzero(np.asarray(pc.is_in(words, prefixes))[word_ids])
    candidates, matches = words.take(word_ids[starts]), [np.empty((2, 0), np.int64)]
    while len(starts):
        # The first entry is a sentence break, so a candidate that wraps around terminates there.
        next_words = words.take(word_ids.take(starts + len(matches), mode="wrap"))
        next_words = pc.if_else(pc.equal(next_words, ""), None, next_words)
        candidates = pc.binary_join_element_wise(candidates, next_words, "")
        is_match, is_prefix = (
            np.asarray(pc.is_in(candidates, values)) for values in (keywords, prefixes)
        )
        matches.append(
            [
                starts[is_match],
                pc.index_in(candidates.filter(is_match), keywords).to_numpy(),
            ]
        )
        starts, candidates = starts[is_prefix], candidates.filter(is_prefix)
    matches = np.hstack(matches)
    matches[1] = pc.index_in(keywords, words).to_numpy()[matches[1]]
    return matches


def _expand_token_variants(tokens: pa.Array) -> pa.ListArray:
    """Return each token's normalised variants. A token with no letters yields an empty string."""
    parts = pc.ascii_trim(pc.replace_substring_regex(tokens, r"\PL+", " "), " ")
    is_too_long = pc.greater(pc.utf8_length(parts), MAX_WORD_LETTERS)
    is_obfuscated = pc.and_(
        pc.match_substring_regex(tokens, _OBFUSCATED_WORD_PATTERN),
        pc.not_equal(parts, ""),
    )
    has_variants = pc.or_(
        pc.or_(is_too_long, is_obfuscated), pc.match_substring(parts, " ")
    )
    deobfuscated = to_list(
        _deobfuscate(pc.if_else(is_obfuscated, tokens, "").filter(has_variants))
    )
    variants = pa.array(
        map(_join_word_variants, to_list(parts.filter(has_variants)), deobfuscated),
        pa.string(),
    )
    return pc.split_pattern(pc.replace_with_mask(parts, has_variants, variants), " ")


def _deobfuscate(tokens: pa.Array) -> pa.Array:
    for symbol, letter in _LEETSPEAK_MAP.items():
        tokens = pc.replace_substring(tokens, symbol, letter)
    return pc.replace_substring_regex(tokens, r"\PL+", "")


def _join_word_variants(parts: str, unmasked: str) -> str:
    subwords = (part for part in parts.split() if len(part) >= MIN_PART_LETTERS)
    return " ".join(
        word[start : start + MAX_WORD_LETTERS]
        for word in dict.fromkeys([parts.replace(" ", ""), unmasked, *subwords])
        for start in range(0, len(word), MAX_WORD_LETTERS)
    )


def _mark_sentence_breaks(text: bytes) -> str:
    marked = f"\n{text.decode(errors='replace').lower()}"
    for delimiter in ("\n", ". ", "! ", "? "):
        marked = marked.replace(delimiter, f" {_SENTENCE_BREAK} ")
    return _SPACED_LETTERS_PATTERN.sub(
        lambda match: f" {match[0].replace(' ', '')}", marked
    ).strip()
