"""Load tokenizer files and encode individual words with them."""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quotelens.llm.arrays import (
    build_binary_column,
    binary_column_to_numpy,
    hash_words,
    build_list_column,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_WORDS_PER_BATCH = 1024
_WORDS_PER_LINE = 64

# Bytes that a byte-level vocabulary maps to themselves. The rest map to consecutive code points
# starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Words made of these letters are already NFC-normalised, and each letter lowercases to one letter.
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


@dataclass(frozen=True)
class BpeVocabulary:
    """A tokenizer file for the ``tokenizers`` library. Tasks receive its contents, not its path."""

    definition: str

    @classmethod
    def load(cls, path: str) -> BpeVocabulary:
        """Read the tokenizer file on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def require_byte_level(self) -> None:
        """Raise unless this is byte-level BPE whose tokens never span a word and the next space."""
        spec = json.loads(self.definition)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_standard = (
            spec["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        if not (is_standard and _added_tokens_stay_within_words(spec)):
            raise ValueError(
                "Expected a byte-level BPE tokenizer with the standard word pattern"
            )

    def is_word_level(self) -> bool:
        """Check if the tokenizer lowercases, drops whitespace and marks the end of each letter run."""
        spec = json.loads(self.definition)
        normalizers = {
            step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
        }
        pre_tokenizer = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        return (
            bool(spec["model"].get("end_of_word_suffix"))
            and {"Lowercase"} <= normalizers <= {"Lowercase", "NFC", "Replace"}
            and r"|[\p{L}]+|" in pre_tokenizer.get("pattern", {}).get("Regex", "")
            and _added_tokens_stay_within_words(spec)
        )

    def pieces(self) -> pa.Table:
        """Return ``(id, piece)``, mapping each id of a byte-level vocabulary to its raw bytes."""
        spec = json.loads(self.definition)
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        to_latin1 = dict(enumerate(non_printable, 256))
        tokens = spec["model"]["vocab"].items()
        pieces = {
            token_id: token.translate(to_latin1).encode("latin-1")
            for token, token_id in tokens
        }
        pieces |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        return pa.table(
            {"id": pa.array(list(pieces), pa.int32()), "piece": list(pieces.values())}
        )


def _added_tokens_stay_within_words(spec: dict) -> bool:
    return not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"][0].isalpha()
        or any(char.isspace() for char in token["content"])
        for token in spec["added_tokens"]
    )


class Encoder:
    """A single-threaded, per-task tokenizer without truncation, padding or added special tokens."""

    def __init__(self, vocabulary: BpeVocabulary) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each string."""
        parts = [
            pa.array(self._ids(batch.to_pylist()), TOKEN_IDS_TYPE)
            for batch in _batch_words(texts)
        ]
        return pa.concat_arrays([pa.array([], TOKEN_IDS_TYPE), *parts])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class CachingEncoder(Encoder):
    """Encodes texts through a per-word cache. The vocabulary must satisfy ``is_word_level``.

    The cache is direct-mapped: a word hashes to a single slot, and a lookup is a hit only if the
    stored word matches exactly. The cache is cleared once it exceeds ``cache_bytes``.
    """

    def __init__(self, vocabulary: BpeVocabulary, cache_bytes: int = 48 << 20) -> None:
        super().__init__(vocabulary)
        self.cache_bytes = cache_bytes
        self._clear()
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.array([token.endswith(suffix) for token in tokens])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        distinct = words.flatten().dictionary_encode()
        part_ids = self._cached(_split_stems_and_suffixes(distinct.dictionary))
        distinct_word_ids = build_list_column(
            part_ids.flatten(), part_ids.offsets.to_numpy()[::2]
        )
        word_ids = distinct_word_ids.take(distinct.indices)
        return build_list_column(
            word_ids.flatten(), word_ids.offsets.to_numpy()[words.offsets]
        )

    def _clear(self) -> None:
        """Reset the cache. All unused slots point to entry 0, the empty word."""
        self.slots = np.zeros(self.cache_bytes // 8, np.int32)
        self.words, self.ids = pa.array([""]), pa.array([[]], TOKEN_IDS_TYPE)

    def _cached(self, words: pa.Array) -> pa.ListArray:
        if self.words.nbytes + self.ids.nbytes > self.cache_bytes:
            self._clear()
        entries = np.zeros(len(words), np.int32)
        non_empty = np.flatnonzero(pc.binary_length(words))
        entries[non_empty] = self.slots[self._slots_of(words.take(non_empty))]
        misses = np.flatnonzero(pc.not_equal(self.words.take(entries), words))
        uncached = words.take(misses).dictionary_encode()
        n_cached = len(self.words)
        entries[misses] = n_cached + uncached.indices.to_numpy()
        self.slots[self._slots_of(uncached.dictionary)] = n_cached + np.arange(
            len(uncached.dictionary)
        )
        self.words = pa.concat_arrays([self.words, uncached.dictionary])
        self.ids = pa.concat_arrays([self.ids, self._new(uncached.dictionary)])
        return self.ids.take(entries)

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        data, offsets = binary_column_to_numpy(words)
        return hash_words(data, offsets[:-1], np.diff(offsets)) % len(self.slots)

    def _new(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        order = np.argsort(~is_alpha, kind="stable")
        alpha_words = words.filter(is_alpha)
        other_words = words.filter(~is_alpha)
        parts = [
            *map(self._in_lines, _batch_words(alpha_words)),
            super().encode(other_words),
        ]
        return pa.concat_arrays(parts).take(np.argsort(order, kind="stable"))

    def _in_lines(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words joined into lines, which is cheaper than encoding each alone.

        The ids are split at end-of-word tokens. In the rare case that a word has more than one,
        fall back to encoding the words separately.
        """
        lines = [" ".join(line) for line in batched(words.to_pylist(), _WORDS_PER_LINE)]
        ids = np.fromiter(chain.from_iterable(self._ids(lines)), np.int32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):
            return super().encode(words)
        return build_list_column(ids, np.concatenate([[0], ends]))


def _batch_words(words: pa.Array) -> list[pa.Array]:
    return [
        words.slice(start, _WORDS_PER_BATCH)
        for start in range(0, len(words), _WORDS_PER_BATCH)
    ]


def _split_stems_and_suffixes(words: pa.Array) -> pa.Array:
    """Split each word into a stem and a suffix, so that "Word," and "word" share a cache entry.

    A Latin word splits into its lowercased letters and its trailing punctuation. Any other word is
    unchanged, with an empty suffix. The two parts encode to the same ids as the original word.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    is_latin = pc.match_substring_regex(stems, _LATIN_WORD)
    data, offsets = binary_column_to_numpy(
        pc.if_else(is_latin, pc.utf8_lower(words), words)
    )
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] += pc.binary_length(
        pc.if_else(is_latin, stems, words)
    ).to_numpy()
    return build_binary_column(data, split_offsets).view(pa.string())
