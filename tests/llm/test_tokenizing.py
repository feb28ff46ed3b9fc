"""Test the streaming encoder and decoder against the tokenizers library. The garbled texts here are synthetic."""

import hashlib
import json
import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskweave.llm import queries, tokenizing
from riskweave.llm.frames import read_table
from riskweave.llm.transducer import Decoder, Encoder, Vocabulary
from tests.llm.corpus import make_documents, with_conflicting_columns

WORD_ENDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"al'. \n\t\r\x1c\x85\xa0Σİß7½é😀中",
    "'ll",
    "'S",
    "<|endoftext|>",
    "<|endof",
    "</w>",
    "the" * 9,
    "!" * 9,
]
COMBINING_CHARS = [
    chr(code)
    for code in (
        0x301,
        0x323,
        0x338,
        0x1100,
        0x1161,
        0x11A8,
        0x9C7,
        0x9BE,
        0x212A,
        0x2000,
    )
]


def load_tokenizer_definition(name: str) -> dict:
    return json.loads(Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))


@cache
def tools(name: str) -> tuple[Vocabulary, Encoder, Decoder, Tokenizer]:
    vocabulary = Vocabulary(load_tokenizer_definition(name))
    return (
        vocabulary,
        Encoder(vocabulary),
        Decoder(vocabulary),
        Tokenizer.from_str(json.dumps(load_tokenizer_definition(name))),
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def feed_in_chunks(transducer, data, chunk_size: int) -> list:
    return [
        *(
            transducer.feed(data[offset : offset + chunk_size])
            for offset in range(0, len(data), chunk_size)
        ),
        transducer.finish(),
    ]


@pytest.mark.parametrize("name", [WORD_ENDS, BYTES])
@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    parts=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS + COMBINING_CHARS) | st.text(max_size=2),
        max_size=40,
    ),
    step=st.integers(1, 50),
)
def test_chunked_encoding_and_decoding_match_reference(name, parts, step):
    _, encoder, decoder, reference = tools(name)
    ids = reference.encode("".join(parts), add_special_tokens=False).ids
    assert b"".join(feed_in_chunks(encoder, "".join(parts), step)) == pack_token_ids(
        ids
    )
    assert "".join(feed_in_chunks(decoder, pack_token_ids(ids), 4)) == reference.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", [WORD_ENDS, BYTES])
def test_encoding_common_characters_matches_reference(name):
    _, encoder, _, reference = tools(name)
    for char in map(chr, [*range(0x300), *range(0x2010, 0x2028)]):
        text = f"a{char}b {char}{char}.{char}1 {char}"
        assert encoder.finish(text) == pack_token_ids(
            reference.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", [WORD_ENDS, BYTES])
@pytest.mark.parametrize(
    "syllables",
    [["a"], ["in", "ter", "nation", "al", "the"], [*"=-.'"], [*"中文é"], [" ", "\n"]],
)
def test_long_pretoken_is_streamed_with_bounded_buffer(name, syllables):
    vocabulary, encoder, _, reference = tools(name)
    text = "".join(random.Random(11).choices(syllables, k=20_000))
    encoded_chunks = []
    for offset in range(0, len(text), 97):
        encoded_chunks.append(encoder.feed(text[offset : offset + 97]))
        assert encoder.held <= 2 * vocabulary.lookahead + 30
    assert b"".join([*encoded_chunks, encoder.finish()]) == pack_token_ids(
        reference.encode(text, add_special_tokens=False).ids
    )


def test_lookahead_covers_right_to_left_merge_chain():
    chain = "abcdefghij"
    definition = load_tokenizer_definition(BYTES)
    merges = [[chain[i], chain[i + 1]] for i in reversed(range(len(chain) - 1))]
    byte_tokens = [
        token
        for token, token_id in definition["model"]["vocab"].items()
        if token_id < 256
    ]
    definition["model"] |= {
        "merges": merges,
        "vocab": {
            token: n for n, token in enumerate([*byte_tokens, *map("".join, merges)])
        },
    }
    vocabulary = Vocabulary(definition)
    symbols = [vocabulary.inner_symbols[byte] for byte in chain.encode()]
    assert vocabulary.merge(symbols)[0] != vocabulary.merge(symbols[:-1])[0]
    assert vocabulary.lookahead == len(chain) - 1


@pytest.mark.parametrize("name", [WORD_ENDS, BYTES])
def test_decoding_arbitrary_and_unknown_ids_matches_reference(name):
    _, _, decoder, reference = tools(name)
    ids = random.Random(12).choices([*range(90, 300), 49407, 50256, 60_000], k=3000)
    assert "".join(
        feed_in_chunks(decoder, pack_token_ids(ids), 12)
    ) == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize(
    "change",
    [{"normalizer": {"type": "NFKD"}}, {"pre_tokenizer": {"type": "Whitespace"}}],
)
def test_rejects_non_streamable_tokenizer_config(change):
    with pytest.raises(ValueError, match="Cannot stream"):
        Vocabulary(load_tokenizer_definition(BYTES) | change)


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é😀 <|endoftext|>\r\n"),
        (3, "a"),
        (3, "a"),
        (4, "Long é😀, " * 100_000),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "token_ids", "decoded", "_fields"
    )
    vocabulary = tools(BYTES)[0]
    decoded_rows = tokenizing.decode(
        tokenizing.encode(docs, vocabulary), vocabulary
    ).collect()
    assert [(row.decoded, row["_fields"]) for row in decoded_rows] == [
        (text or "", "mine") for _, text in rows
    ]
    assert tokenizing.encode(docs.limit(0), vocabulary).isEmpty()


def test_readable_decoding_replaces_end_of_word_markers_and_invalid_utf8(spark):
    docs = spark.range(1).select(F.lit(b"Hello, \xff W\xc3\xb6rld").alias("text"))
    vocabulary = tools(WORD_ENDS)[0]
    decoded_df = tokenizing.decode(
        tokenizing.encode(docs, vocabulary), vocabulary, readable=True
    )
    assert decoded_df.first().decoded == f"hello , {chr(0xFFFD)} wörld "


def test_token_digests_match_reference(spark, recorded_dir):
    reference, expected = tools(WORD_ENDS)[3], []
    for row in read_table(spark, recorded_dir, "documents").collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        outputs = (
            pack_token_ids(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(output).hexdigest() for output in outputs),
            )
        )
    assert sorted(queries.token_digests(spark, recorded_dir).collect()) == sorted(
        expected
    )
