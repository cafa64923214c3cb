"""Byte-level BPE vocabularies, and encoders that deduplicate and cache word-sized pieces."""

from __future__ import annotations

import json
import string
from abc import ABC, abstractmethod
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from joulecast.llm.text_arrays import sizes_to_offsets, from_flat_bytes, to_flat_bytes

MAX_CACHE_BYTES = 1 << 24
# Non-ASCII code points with the Unicode White_Space property.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_PIECES_PER_TEXT = 64
_TEXTS_PER_CALL = 16


def build_byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents.

    Printable Latin-1 characters other than space map to themselves; the remaining bytes are
    assigned consecutive code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(code_point): byte for code_point, byte in enumerate(non_printable, 0x100)
    }


def pack_token_ids(token_ids: pa.Array) -> pa.Array:
    """Pack each list of ids as little-endian uint32, the format that data loaders memory-map."""
    data = token_ids.flatten().to_numpy().astype("<u4").view(np.uint8)
    return from_flat_bytes(
        data, 4 * sizes_to_offsets(token_ids.value_lengths().to_numpy())
    ).cast(pa.binary())


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only byte-level BPE that leaves the text as it is can be used."
        )


class Vocabulary:
    """Tokens and merges loaded from a byte-level BPE file in the ``tokenizers`` format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            definition = json.load(file) | {"truncation": None, "padding": None}
        _validate_byte_level_bpe(definition)
        self.definition = json.dumps(definition)
        self.added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        alphabet = build_byte_alphabet()
        token_to_id = definition["model"]["vocab"]
        id_to_bytes = {
            token_id: (
                token.encode()
                if token in self.added
                else bytes(map(alphabet.get, token))
            )
            for token, token_id in (token_to_id | self.added).items()
        }
        self.size = max(id_to_bytes) + 1
        # Append an empty sentinel entry for out-of-vocabulary ids.
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, skipping unknown ids and replacing invalid UTF-8."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        data, token_offsets = to_flat_bytes(self.spellings.take(lookup_ids))
        offsets = token_offsets[
            sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(texts, pa.string())


def _build_safe_split_table(added_tokens: dict[str, int]) -> np.ndarray:
    """Build a lookup table of the byte pairs that the pre-tokenizer splits in any context.

    It always splits before whitespace that follows non-whitespace, and between an ASCII letter or
    digit and punctuation. Pairs inside an added token are excluded so the token is never split.
    """

    def to_byte_values(characters: str) -> list[int]:
        return list(characters.encode())

    is_safe = np.zeros((256, 256), bool)
    is_safe[ord("!") :, to_byte_values(string.whitespace)] = True
    is_safe[
        np.ix_(
            to_byte_values(string.ascii_letters + string.digits),
            to_byte_values(string.punctuation),
        )
    ] = True
    for token in map(to_byte_values, added_tokens):
        is_safe[token[:-1], token[1:]] = False
    return is_safe.ravel()


class CachingEncoder(ABC):
    """Base encoder that splits texts at guaranteed token boundaries and caches each piece's ids.

    A piece is roughly one word. The cache is bounded, lives as long as the Python worker and does
    not affect the output.
    """

    def __init__(self, vocabulary: Vocabulary, max_cache_bytes: int = MAX_CACHE_BYTES):
        self.vocabulary = vocabulary
        self._max_cache_bytes = max_cache_bytes
        self._is_safe_cut = _build_safe_split_table(vocabulary.added)
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    @abstractmethod
    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode deduplicated pieces, returning one list of token ids per piece."""

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets, including the end offset, that are safe to split at."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_safe_cut[byte_pairs]
        after_multibyte = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80))
        space_suffixes = [
            int.from_bytes(chr(space).encode()[-2:]) for space in _UNICODE_SPACES
        ]
        is_boundary[
            after_multibyte[np.isin(byte_pairs[after_multibyte], space_suffixes)] + 2
        ] = False
        return is_boundary

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of pieces, and return it with each text's offsets."""
        data, offsets = to_flat_bytes(texts)
        is_boundary = self._may_cut(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_flat_bytes(data, boundaries).view(
            pa.large_string()
        ), boundaries.searchsorted(offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces, text_offsets = self._cut(texts)
        dict_encoded = pieces.dictionary_encode()
        unique_pieces = dict_encoded.dictionary
        batch_indices = pc.index_in(self._pieces, unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        new_pieces = unique_pieces.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self.encode_pieces(new_pieces)])
        if (
            self._pieces.nbytes + new_pieces.nbytes + ids.nbytes
            <= self._max_cache_bytes
        ):
            self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids

        ids_by_piece = ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(text_offsets), ids_by_piece.values
        )


class LibraryEncoder(CachingEncoder):
    """Caching encoder that delegates cache misses to the ``tokenizers`` library."""

    def __init__(self, vocabulary: Vocabulary, max_cache_bytes: int = MAX_CACHE_BYTES):
        super().__init__(vocabulary, max_cache_bytes)
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        # The library is faster on longer strings, so concatenate pieces wherever that is safe.
        data, offsets = to_flat_bytes(pieces)
        can_concat = self._may_cut(data)[offsets]
        can_concat[::_PIECES_PER_TEXT] = False
        texts = (
            from_flat_bytes(data, offsets[~can_concat])
            .view(pa.large_string())
            .to_pylist()
        )
        options = {"is_pretokenized": True, "add_special_tokens": False}
        encodings = (
            self._tokenizer.encode_batch_fast([batch], **options)[0].ids
            for batch in batched(texts, _TEXTS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.int32)
        # Encoding is lossless, so the tokens' byte offsets give the boundaries between pieces.
        token_offsets = to_flat_bytes(self.vocabulary.spellings.take(ids))[1]
        return pa.ListArray.from_arrays(
            token_offsets.searchsorted(offsets).astype(np.int32), ids
        )
