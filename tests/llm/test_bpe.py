"""Test that BPE encoding and decoding match ``tokenizers`` and that the transducer is minimal."""

import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pixelframe.llm import bpe
from pixelframe.llm.queries import encode_and_decode
from pixelframe.llm.tables import read_text_table
from pixelframe.llm.transducer import Transducer, compile_transducer
from pixelframe.llm.vocabulary import DEFAULT_FILE, Vocabulary
from pixelframe.sources.tables import literal_table
from tests.llm import made_up
from tests.support.compare import assert_rows_equal

# Fragments that affect word boundaries: contractions, whitespace, marks and a special token.
FRAGMENTS = [
    *"' ' s t re ve m ll d l r a B 1 ² . ! é \u0301 中 😀 <| |> <|endoftext|>".split(
        " "
    )
]
FRAGMENTS += [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x00",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_corpus_digests_match_reference_tokenizer(spark, corpus, library):
    expected = []
    for row in read_text_table(spark, corpus, "documents").collect():
        ids = encode_token_ids(library, row.text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        expected.append(
            (row.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_rows_equal(encode_and_decode(spark, corpus), expected)


@pytest.mark.parametrize("max_words", [0, 300])
def test_edge_case_texts_round_trip_for_any_lexicon_size(
    spark, library, vocabulary, max_words
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=n % 13)) for n in range(20_000)]
    texts += [
        "a" * 50_001,
        " " * 999 + "x",
        "".join(rng.choices("etaoinshr", k=30_000)),
    ]
    texts += ["<|endof", "text|>", "".join(map(chr, range(0x20, 0xD000, 7)))]
    rows = [*enumerate(texts, 100), *made_up.EDGE_CASE_ROWS]
    docs = made_up.with_clashing_columns(made_up.make_documents(spark, rows))
    lexicon = bpe.build_lexicon(docs, vocabulary, max_words)
    encoded = docs.withColumn("ids", bpe.encode("text", lexicon))
    actual = encoded.select("text", "ids", bpe.decode("ids", vocabulary)).collect()
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert ids == encode_token_ids(library, text) and decoded == (text or "")


def test_token_lengths(odd_documents, no_documents, library, vocabulary):
    expected = [
        (doc_id, len(encode_token_ids(library, text)))
        for doc_id, text in made_up.EDGE_CASE_ROWS
    ]
    assert_rows_equal(bpe.token_lengths(odd_documents, vocabulary), expected)
    assert bpe.token_lengths(no_documents, vocabulary).collect() == []


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library, vocabulary):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(upper_bound) for _ in range(9)]
        for upper_bound in [256, 50_257] * 100
    ]
    df = literal_table(
        spark, [(ids,) for ids in [*id_lists, [50_256], [], None]], "ids array<int>"
    )
    for ids, text in df.select("ids", bpe.decode("ids", vocabulary)).collect():
        assert text == library.decode(ids or [], skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


WORDS = st.lists(st.sampled_from([0, 63, 64, 255]), max_size=5).map(bytes)


@settings(deadline=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(WORDS))
def test_transducer_lookup_matches_dictionary(entries, extra_words):
    query_words = [*extra_words, *entries]
    transducer = Transducer(compile_transducer(entries.items()))
    is_known, ids = transducer.look_up(pa.array(query_words, pa.binary()))
    assert is_known.tolist() == [word in entries for word in query_words]
    assert ids.to_pylist() == [entries[word] for word in query_words if word in entries]


def test_equal_suffixes_with_equal_outputs_share_states():
    stems = {b"walk": 1, b"talk": 2, b"jump": 3}
    suffixes = {b"ed": 8, b"ing": 9}
    entries = [
        (stem + suffix, [stems[stem], suffixes[suffix]])
        for stem in stems
        for suffix in suffixes
    ]
    # Expected states: initial, three each for "alk" and "ump", end of stem, "e", "i", "in", final.
    assert Transducer(compile_transducer(entries)).n_states == 12
