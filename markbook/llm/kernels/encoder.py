"""Cached tokenization that encodes each distinct word only once."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from markbook.llm.kernels.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
)

_CACHE_BYTES = 48 << 20

# End of the Latin, Greek and Cyrillic ranges. Unicode normalization never merges these letters.
_LETTERS_END = 0x530

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

_PUNCTUATION = '.,;:!?)"#$%&*'

# Covers every context in which a split point might not be a token boundary.
_PROBE_TEXT = (
    "One two\nFour's  five.\nSix.\n\n 6,7 é\n(8)\u00a0 a \n\tΟΔΟΣ. 語 , x.."
    + "x".join(_PUNCTUATION)
)


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, word ends, and word starts after a newline."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_newline = data == ord("\n")
    is_split = np.zeros(len(data) + 1, bool)
    is_inner_split = is_split[1:-1]
    is_inner_split[:] = ((data[1:] == ord(" ")) | is_newline[1:]) & (
        data[:-1] > ord(" ")
    )
    after_non_ascii = np.flatnonzero(is_inner_split & (data[:-1] > 0x7F)) + 1
    is_split[after_non_ascii] = ~np.isin(data[after_non_ascii - 2], _WIDE_SPACE_BYTES)
    is_inner_split |= is_split[:-2] & is_newline[:-1] & is_letter[1:]
    after_letters = (
        np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_inner_split) + 1
    )
    is_split[after_letters] = np.isin(data[after_letters], list(_PUNCTUATION.encode()))
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


class CachingEncoder:
    """Produces the same token ids as tokenizing whole texts, several times faster.

    Texts are split only where the pre-tokenizer always splits, and each piece's ids are cached. On a
    cache miss, a plain word goes directly to the tokenizer's model through a translation table that
    reproduces normalization and pre-tokenization. If the tokenizer splits differently, texts are
    encoded whole.
    """

    def __init__(self, tokenizer_json: str, literal_specials: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = literal_specials
        self._added = self._tokenizer.get_added_tokens_decoder().values()
        self.cuts_texts = self._splits_at_every_cut()
        self._spelling = self._plain_spelling() if self.cuts_texts else {}
        letters = "".join(map(chr, self._spelling)).strip()
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = flatten_bytes(texts)
        split_offsets = (
            _find_split_offsets(data, text_offsets)
            if self.cuts_texts
            else np.unique(text_offsets)
        )
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        token_offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        return (
            ids.flatten().to_numpy(),
            token_offsets[np.searchsorted(split_offsets, text_offsets)],
        )

    def _words(self, *texts: str) -> list[str]:
        """Normalize and pre-tokenize texts into the words passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = map(normalizer.normalize_str, texts) if normalizer else texts
        return [
            word
            for text in normalized
            for word, _ in pre_tokenizer.pre_tokenize_str(text)
        ]

    def _splits_at_every_cut(self) -> bool:
        def split_text(text: str) -> list[str]:
            data, text_offsets = flatten_bytes(pa.array([text]))
            return (
                to_binary_array(data, _find_split_offsets(data, text_offsets))
                .cast(pa.string())
                .to_pylist()
            )

        return (
            self._tokenizer.pre_tokenizer is not None
            and not any(
                token.rstrip or len(split_text(token.content)) > 1
                for token in self._added
            )
            and self._words(_PROBE_TEXT) == self._words(*split_text(_PROBE_TEXT))
        )

    def _plain_spelling(self) -> dict[int, str]:
        """Map a leading space, and each letter that never splits a word, to its model input form."""
        probe_words = self._words(" a")
        if len(probe_words) != 1 or any(
            f"{token.content}a".strip().isalpha() for token in self._added
        ):
            return {}
        char_map = {ord(" "): probe_words[0].removesuffix("a")}
        for letter in filter(str.isalpha, map(chr, range(_LETTERS_END))):
            normalized = "".join(self._words(letter))
            if self._words(f" {letter}a{letter}a") == [
                f"{char_map[ord(' ')]}{normalized}a{normalized}a"
            ]:
                char_map[ord(letter)] = normalized
        return char_map

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        # Build the hash table on the batch's few pieces and probe it with the much larger cache.
        batch_indices = pc.index_in(self._pieces, value_set=unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        self._learn(unique_pieces.take(cache_misses))
        ids = self._ids.take(cache_indices)
        while self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half, since frequent pieces tend to be cached first.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        return ids

    def _learn(self, pieces: pa.Array) -> None:
        tokenize = self._tokenizer.model.tokenize
        id_lists = [
            (
                [token.id for token in tokenize(piece.translate(self._spelling))]
                if self._plain_word.fullmatch(piece)
                else self._tokenizer.encode(piece, add_special_tokens=False).ids
            )
            for piece in pieces.cast(pa.string()).to_numpy(zero_copy_only=False)
        ]
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = pa.concat_arrays([self._ids, pa.array(id_lists, self._ids.type)])
