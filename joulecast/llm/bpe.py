"""Byte-pair encoding (BPE) by depth-first traversal of a trie of distinct words.

Dropping the last token of a word's encoding gives the encoding of a prefix of that word, so each
trie node only needs the last token of its prefix. This is the unique token that ends at the node
and that BPE would not merge with the preceding token (van Antwerpen and Neubeck, 2024). Words
with a common prefix share that prefix's state, and run time is linear in word length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from joulecast.llm.documents import clean_text_column, expand_struct
from joulecast.llm.tasks import (
    ARROW_BATCH_BYTES,
    broadcast,
    limit_arrow_batches,
    make_text_udf,
)
from joulecast.llm.word_encoding import (
    MAX_CACHE_BYTES,
    CachingEncoder,
    Vocabulary,
    build_byte_alphabet,
    pack_token_ids,
)
from joulecast.operators.rows import named

_PIECES_PER_TRIE = 1 << 12
_MAX_CACHED_PAIRS = 1 << 19


class WordTrie:
    """A path-compressed (radix) trie. Each node represents the prefix ``word[:depth]``."""

    __slots__ = ("children", "depth", "word")

    def __init__(self, word: str = "", depth: int = 0):
        self.word = word
        self.depth = depth
        self.children = {}

    def insert(self, word: str) -> None:
        """Insert a word. Its terminal node satisfies ``len(node.word) == node.depth``."""
        node = self
        while node.depth < len(word):
            next_char = word[node.depth]
            child = node.children.get(next_char) or WordTrie(word, len(word))
            if not word.startswith(child.word[node.depth : child.depth], node.depth):
                split_depth = node.depth + 1
                while (
                    split_depth < len(word)
                    and word[split_depth] == child.word[split_depth]
                ):
                    split_depth += 1
                grandchild = child
                child = WordTrie(child.word, split_depth)
                child.children[grandchild.word[split_depth]] = grandchild
            node.children[next_char] = child
            node = child
        node.word = word

    def edges(self) -> Iterator[tuple[int, WordTrie]]:
        """Yield (parent depth, node) for every descendant in depth-first order."""
        stack = [(self.depth, child) for child in self.children.values()]
        while stack:
            parent_depth, node = stack.pop()
            yield parent_depth, node
            if node.children:
                stack += [(node.depth, child) for child in node.children.values()]


class MergeRules:
    """The tokens that BPE can produce, ranked in merge order."""

    def __init__(self, merges: Iterable[str | list[str]]):
        self.tokens = list(build_byte_alphabet())
        self._numbers = {token: rank for rank, token in enumerate(self.tokens)}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._remembered: dict[int, bool] = {}
        known_tokens = set(self.tokens)
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in known_tokens or right not in known_tokens:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} comes before its parts."
                )
            known_tokens.add(left + right)
            pair = self._numbers.get(left), self._numbers.get(right)
            if None not in pair and self.stay_apart(*pair):
                self._numbers[left + right] = self._merged[pair] = len(self.tokens)
                self._parts[len(self.tokens)] = pair
                self.tokens.append(left + right)

    def stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the text of two adjacent tokens as exactly those two tokens.

        Undoes their merges in reverse order. At each step, the pair spanning the token boundary
        must not have a merge that precedes the one just undone.
        """
        rank_limit = len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) not in self._parts:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Equal-rank merges apply left to right, so the boundary pair takes precedence here.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _last_token(self, word: str, states: list[int]) -> int:
        """Return the last token of ``word[:len(states) + 1]``, given those of shorter prefixes."""
        ranks = self._numbers
        pair_cache = self._remembered
        end = len(states) + 1
        for start in range(end - 1, 0, -1):
            token = ranks.get(word[start:end])
            if token is not None:
                pair_key = states[start - 1] << 32 | token
                is_valid_pair = pair_cache.get(pair_key)
                if is_valid_pair is None:
                    is_valid_pair = pair_cache[pair_key] = self.stay_apart(
                        states[start - 1], token
                    )
                if is_valid_pair:
                    return token
        return ranks[word[:end]]

    def encode(self, trie: WordTrie) -> Iterator[tuple[str, list[str]]]:
        """Yield (word, tokens) for each word in the trie, computing shared prefixes only once."""
        if len(self._remembered) > _MAX_CACHED_PAIRS:
            self._remembered.clear()
        states: list[int] = []
        for parent_depth, node in trie.edges():
            del states[parent_depth:]
            for _ in range(parent_depth, node.depth):
                states.append(self._last_token(node.word, states))
            if node.depth == len(node.word):
                tokens, end = [], node.depth
                while end:
                    tokens.append(self.tokens[states[end - 1]])
                    end -= len(tokens[-1])
                yield node.word, tokens[::-1]


class TrieEncoder(CachingEncoder):
    """Encodes uncached text pieces using a trie of their words.

    Only pre-tokenization is delegated to the ``tokenizers`` library, since it depends on the
    Unicode tables that the library was built with.
    """

    def __init__(self, vocabulary: Vocabulary, max_cache_bytes: int = MAX_CACHE_BYTES):
        super().__init__(vocabulary, max_cache_bytes)
        model = json.loads(vocabulary.definition)["model"]
        self._rules = MergeRules(model["merges"])
        self._token_ids = model["vocab"]
        self._splitter = ByteLevel(add_prefix_space=False)
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def _words(self, piece: str) -> list[str | int]:
        """Pre-tokenize a piece into words, replacing added tokens with their ids."""
        words = []
        for part in self._added.split(piece):
            if part in self.vocabulary.added:
                words.append(self.vocabulary.added[part])
            else:
                words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
        return words

    def _encode_with_one_trie(self, pieces: pa.Array) -> pa.Array:
        words_by_piece = [self._words(piece) for piece in pieces.to_pylist()]
        ids_by_word = {
            token_id: [token_id] for token_id in self.vocabulary.added.values()
        }
        trie = WordTrie()
        for word in {
            word for words in words_by_piece for word in words
        } - ids_by_word.keys():
            trie.insert(word)
        for word, tokens in self._rules.encode(trie):
            ids_by_word[word] = [self._token_ids[token] for token in tokens]
        ids_by_piece = [
            [token_id for word in words for token_id in ids_by_word[word]]
            for words in words_by_piece
        ]
        return pa.array(ids_by_piece, pa.list_(pa.int32()))

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        # Sorting keeps common prefixes together when there are too many pieces for one trie.
        order = pc.sort_indices(pieces)
        starts = range(0, len(pieces) + 1, _PIECES_PER_TRIE)
        chunks = (pieces.take(order.slice(start, _PIECES_PER_TRIE)) for start in starts)
        encoded = pa.concat_arrays(
            [self._encode_with_one_trie(chunk) for chunk in chunks]
        )
        return encoded.take(pc.sort_indices(order))


def encode_documents(
    docs: DataFrame, tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library's output for the same tokenizer file.

    No special tokens are inserted, and text of any length is neither truncated nor padded. An
    added token that appears literally in the text maps to its own id. Null or empty text produces
    no ids. Rows are encoded independently without a shuffle, so duplicate rows get identical
    results and empty input produces empty output.
    """
    encoder = TrieEncoder(Vocabulary(tokenizer_file))
    token_ids = make_text_udf(encoder.encode, "array<int>", ARROW_BATCH_BYTES)(
        clean_text_column(text)
    )
    return expand_struct(docs, F.struct(token_ids.alias("token_ids")))


def decode_documents(
    docs: DataFrame, tokenizer_file: str, ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from the token ids, including added tokens.

    Null and unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and a null array is treated
    as empty.
    """
    limit_arrow_batches(docs.sparkSession)
    vocabulary = broadcast(docs.sparkSession, Vocabulary(tokenizer_file))

    def decode(token_ids: pa.Array) -> pa.Array:
        return vocabulary.value.decode(token_ids)

    return docs.withColumn("decoded", F.arrow_udf(decode, "string")(named(ids)))


def round_trip_documents(
    docs: DataFrame, tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Encode and then decode documents, using a single Python worker per task.

    Works like ``encode_documents`` followed by ``decode_documents``, except that ``token_ids`` is
    a binary column of packed little-endian 32-bit integers.
    """
    encoder = TrieEncoder(Vocabulary(tokenizer_file))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        columns = {
            "token_ids": pack_token_ids(ids),
            "decoded": encoder.vocabulary.decode(ids),
        }
        return pa.record_batch(columns).to_struct_array()

    round_trip_udf = make_text_udf(
        encode_and_decode, "token_ids binary, decoded string", ARROW_BATCH_BYTES
    )
    return expand_struct(docs, round_trip_udf(clean_text_column(text)))
