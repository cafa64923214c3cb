"""Tests for trie-based BPE encoding and decoding against the tokenizers library."""

import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import BPE

from joulecast.llm.bpe import (
    MergeRules,
    TrieEncoder,
    WordTrie,
    decode_documents,
    encode_documents,
)
from joulecast.llm.tables import get_tokenizer_path
from joulecast.llm.word_encoding import LibraryEncoder, Vocabulary
from tests.comparing import records
from tests.llm.building import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'ll",
    "'",
    "a",
    "the",
]
FRAGMENTS += [
    "é",
    "à",
    "1",
    "000",
    ".",
    "...",
    "-",
    "😀",
    "<|endoftext|>",
    "<|",
    "\0",
    "՘",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module", params=[TrieEncoder, LibraryEncoder])
def encoder(request, vocabulary):
    return request.param(vocabulary, max_cache_bytes=20_000)


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(TEXTS, max_size=5))
def test_encode_matches_library_for_arbitrary_texts(encoder, library_ids, texts):
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library_ids(text) for text in texts]
    assert encoder.vocabulary.decode(ids).to_pylist() == texts


def test_encode_matches_library_for_every_token(encoder, library, library_ids):
    texts = [library.decode([token_id]) for token_id in range(encoder.vocabulary.size)]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library_ids(text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.randoms(), st.sets(st.text("ab", min_size=1, max_size=12)))
def test_trie_encoding_matches_library_for_arbitrary_merges(rng, words):
    tokens, merges = ["a", "b"], []
    for _ in range(12):
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    model = BPE({token: n for n, token in enumerate(tokens)}, merges)
    trie = WordTrie()
    for word in words:
        trie.insert(word)
    expected = {word: [token.value for token in model.tokenize(word)] for word in words}
    assert dict(MergeRules(merges).encode(trie)) == expected


def test_trie_traverses_shared_prefix_once():
    trie = WordTrie()
    words = ["tokens", "token", "tokenizer", "to", "trie"]
    for word in words:
        trie.insert(word)
    prefixes = {word[: end + 1] for word in words for end in range(len(word))}
    assert sum(node.depth - parent_depth for parent_depth, node in trie.edges()) == len(
        prefixes
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 60_000) | st.just(50256)))
def test_decode_matches_library_for_arbitrary_ids(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([ids, None, [None, -1]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_documents_round_trip(spark, library_ids):
    rows = [(1, None), (2, ""), *[(3, "a <|endoftext|>  b")] * 2, (None, "=" * 50_000)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (4, generate_text(0, 200_000))])
    )
    decoded_df = decode_documents(
        encode_documents(docs_df, get_tokenizer_path()), get_tokenizer_path()
    )
    actual = records(decoded_df)
    assert [row["token_ids"] for row in actual] == [
        library_ids(row["text"]) for row in actual
    ]
    assert [row["decoded"] for row in actual] == [
        row["text"] or "" for row in records(docs_df)
    ]
    assert_input_columns_preserved(decoded_df, ["token_ids"])
    assert not records(encode_documents(docs_df.limit(0), get_tokenizer_path()))


def test_ignores_truncation_config_in_tokenizer_file(tmp_path, vocabulary, library_ids):
    truncation = {
        "direction": "Right",
        "max_length": 1,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    path = tmp_path / "cut.json"
    path.write_text(
        json.dumps(json.loads(vocabulary.definition) | {"truncation": truncation})
    )
    ids = LibraryEncoder(Vocabulary(str(path))).encode(pa.array(["one two three"]))
    assert ids.to_pylist() == [library_ids("one two three")]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
