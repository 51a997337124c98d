"""Encode texts as packed token ids using a vocabulary file from the ``tokenizers`` library."""

import functools
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starloom.llm.batches import Words
from starloom.runtime import files

# Memory budget for each Python worker's word-to-ids cache, and the overhead per cache entry.
MAX_CACHE_BYTES = 48 << 20
_CACHE_ENTRY_BYTES = 120
_TRAILING_PUNCTUATION = ".,;:!?"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is shipped with the job, so only the driver needs access to the file."""

    definition: str
    wordwise: bool = False
    """Whether the tokenizer drops whitespace and splits trailing punctuation from words, as BERT's and CLIP's do.

    A word's ids are then independent of context, so each distinct word is encoded once per worker. This produces
    the same ids several times faster.
    """

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, wordwise: bool = False
    ) -> "Vocabulary":
        """Load a JSON vocabulary from any path that Spark can read."""
        return cls(files.read_file(spark, path), wordwise)

    def id_width(self, *extra_ids: int) -> int:
        """Return the bytes per token id: two if all ids fit in 16 bits, otherwise four."""
        return (
            2
            if max(*_load_tokenizer(self.definition).get_vocab().values(), *extra_ids)
            < 2**16
            else 4
        )

    def encode(self, texts: pa.Array, id_width: int) -> list[bytes]:
        """Encode each non-null text as little-endian ids, without special tokens, padding or truncation."""
        encoder = _get_encoder(self.definition, id_width)
        if not self.wordwise:
            return encoder.texts(texts.to_pylist()).to_pylist()
        words = Words.split(texts)
        ids = encoder.words(words.vocabulary).take(words.codes)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, ids), b""
        ).to_pylist()


class _Encoder:
    """Encodes each input as a byte string of packed ids, and caches word encodings until the cache is full."""

    def __init__(self, tokenizer: Tokenizer, id_width: int):
        self._tokenizer = tokenizer
        self._id_width = id_width
        self._memo: dict[str, bytes] = {}
        self._room = MAX_CACHE_BYTES

    def texts(self, texts: Sequence[str]) -> pa.Array:
        return self._packed(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ]
        )

    def words(self, words: pa.Array) -> pa.Array:
        """Encode words, splitting Latin-letter stems from trailing punctuation to improve the cache hit rate."""
        suffixes = pc.utf8_ltrim(words, "".join(map(chr, self._forms)))
        can_split = pc.equal(pc.ascii_rtrim(suffixes, _TRAILING_PUNCTUATION), "")
        stems = pc.if_else(can_split, pc.ascii_rtrim(words, _TRAILING_PUNCTUATION), "")
        if string.ascii_uppercase.translate(
            self._forms
        ) == string.ascii_lowercase.translate(self._forms):
            stems = pc.ascii_lower(stems)
        parts = self._recalled(stems, self._stems), self._recalled(
            pc.if_else(can_split, suffixes, words), self.texts
        )
        return pc.binary_join_element_wise(*parts, b"")

    @functools.cached_property
    def _forms(self) -> dict[int, str]:
        """Translation table from Latin letters to their preprocessed forms; empty unless that is per-character."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        letters = "".join(
            letter for letter in _LATIN_LETTERS if len(preprocess(letter)) == 1
        )
        char_map = {ord(letter): preprocess(letter)[0] for letter in letters}
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        is_per_char = preprocess(letters) == [letters.translate(char_map)] and not any(
            map(set(letters).issuperset, added_tokens)
        )
        return char_map if is_per_char else {}

    def _stems(self, stems: Sequence[str]) -> pa.Array:
        """Encode stems directly with the model, bypassing the preprocessing that dominates the cost of short inputs."""
        tokenize = self._tokenizer.model.tokenize
        normalized = " ".join(stems).translate(self._forms).split(" ")
        return self._packed(
            [
                [token.id for token in tokenize(stem)] if stem else []
                for stem in normalized
            ]
        )

    def _recalled(
        self, pieces: pa.Array, encode: Callable[[Sequence[str]], pa.Array]
    ) -> pa.Array:
        """Return each piece's ids, encoding only cache misses. Frequent pieces appear early, before the cache fills."""
        dict_encoded = pieces.dictionary_encode()
        unique_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._memo.get, unique_pieces)), pa.binary())
        if ids.null_count:
            cache_misses = unique_pieces[ids.is_null().to_numpy(zero_copy_only=False)]
            new_ids = encode(cache_misses)
            ids = pc.replace_with_mask(ids, ids.is_null(), new_ids)
            if self._room > 0:
                self._memo.update(
                    zip(cache_misses, new_ids.to_numpy(zero_copy_only=False))
                )
                self._room -= (
                    sum(map(len, cache_misses))
                    + new_ids.nbytes
                    + len(cache_misses) * _CACHE_ENTRY_BYTES
                )
        return ids.take(dict_encoded.indices)

    def _packed(self, id_lists: list[list[int]]) -> pa.Array:
        offsets = np.cumsum([0, *map(len, id_lists)], dtype=np.int32) * self._id_width
        ids = np.fromiter(chain.from_iterable(id_lists), f"<u{self._id_width}")
        return pa.Array.from_buffers(
            pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )


@functools.lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str, id_width: int) -> _Encoder:
    return _Encoder(_load_tokenizer(definition), id_width)
