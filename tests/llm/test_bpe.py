import json
from functools import cache
from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.llm import queries
from tabwright.llm.bpe import decode_documents, encode_documents, build_chunk_cache
from tabwright.llm.chunks import ChunkEncoder, find_chunk_boundaries
from tabwright.llm.vocabulary import (
    PLAIN_RANGES,
    read_tokenizer_definition,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    collect_in_id_order,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import read_pandas, make_df

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
UNSPLIT = "byte BPE without its splitting pattern"

EDGE_CASE_FRAGMENTS = (
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x85",
    "\x1c",
    "\x00",
    "'s",
    "'",
    "'LL",
    "the",
    "ing",
    "aaaa",
    "é",
    "́",
    "ΟΔΟΣ",
    "İ",
    "ß",
    "12",
    "½",
    "...",
    "!",
    "漢字",
    "가",
    "😀",
    "<|endoftext|>",
    "<|",
    "|>",
)
PASSAGE = generate_text(0, 800)
TEXTS = [
    None,
    "",
    " ",
    PASSAGE,
    PASSAGE,
    f"Lead {PASSAGE}ing on",
    "x" * 9000,
    "漢字" * 3000,
    generate_text(1, 40_000),
]


@cache
def small_chunk_encoder(name: str) -> ChunkEncoder:
    definition = json.loads(
        read_tokenizer_definition(
            resolve_tokenizer_path(BYTE_BPE if name == UNSPLIT else name)
        )
    )
    if name == UNSPLIT:
        definition["pre_tokenizer"]["use_regex"] = False
    return ChunkEncoder(json.dumps(definition), 6, {})


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, UNSPLIT])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2),
        min_size=20,
        max_size=120,
    ).map("".join)
)
def test_chunked_encoding_matches_full_text_encoding(name, text):
    encoder = small_chunk_encoder(name)
    expected = encoder.vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode([text, "", text]).to_pylist() == [expected, [], expected]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_plain_characters_use_fast_path_and_match_tokenizer(name, monkeypatch):
    vocabulary = small_chunk_encoder(name).vocabulary
    plain_chars = [
        chr(code_point)
        for low, high in PLAIN_RANGES
        for code_point in range(low, high + 1)
    ]
    texts = [f"{ch}A{ch}1{ch}!{ch} {ch * 3}'S '{ch}  {ch}" for ch in plain_chars] + [
        "".join(plain_chars),
        "aaaaaaa",
        "abababab",
    ]
    expected = list(map(vocabulary.encode_one, texts))
    monkeypatch.setattr(vocabulary, "encode_one", None)
    assert (
        vocabulary.encode(texts).to_pylist() == expected
        and vocabulary.encode([]).to_pylist() == []
    )


def test_chunk_boundaries_are_content_defined_and_can_split_words():
    def split_into_chunks(text: str) -> list[str]:
        return [
            text[start:end] for start, end in pairwise(find_chunk_boundaries(text, 128))
        ]

    standalone_chunks = split_into_chunks(PASSAGE)
    embedded_chunks = split_into_chunks(
        f"{generate_text(5, 37)} {PASSAGE} {generate_text(6, 20)}"
    )
    assert "".join(standalone_chunks) == PASSAGE and len(standalone_chunks) > 20
    assert len(set(standalone_chunks) - set(embedded_chunks)) <= 3
    assert any(
        left[-1] != " " != right[0] for left, right in pairwise(standalone_chunks)
    )


def test_shared_chunks_are_cached_and_not_reencoded(spark):
    definition = read_tokenizer_definition(resolve_tokenizer_path(WORD_BPE))
    texts_df = make_text_df(
        spark, [f"{generate_text(i, 50)} {PASSAGE}" for i in (1, 2)]
    ).select("text")
    chunk_cache = build_chunk_cache(texts_df, definition, 256, 100_000)
    assert sum(map(len, chunk_cache)) > 0.8 * len(PASSAGE) and all(
        chunk in PASSAGE for chunk in chunk_cache
    )
    assert 0 < sum(map(len, build_chunk_cache(texts_df, definition, 256, 2000))) <= 2000

    encoder = ChunkEncoder(definition, 256, chunk_cache)
    encoded_texts = []
    original_encode = encoder.vocabulary.encode
    encoder.vocabulary.encode = lambda texts: encoded_texts.extend(
        texts
    ) or original_encode(texts)
    assert encoder.encode([PASSAGE]) == original_encode([PASSAGE])
    assert not set(encoded_texts) & set(chunk_cache)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_document_encoding_and_decoding_match_tokenizer(spark, name):
    path = resolve_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(make_text_df(spark, TEXTS)), path
    )
    rows = sorted(
        decode_documents(encoded_df, path).collect(), key=lambda row: row.doc_id
    )
    assert [(row.token_ids, row.n_tokens) for row in rows] == [
        (ids, len(ids)) for ids in expected
    ]
    assert [row.decoded for row in rows] == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]
    assert name == WORD_BPE or [row.decoded for row in rows] == [
        text or "" for text in TEXTS
    ]


def test_skips_invalid_token_ids_and_handles_empty_input(spark):
    path = resolve_tokenizer_path(WORD_BPE)
    token_ids_df = make_df(
        spark,
        "doc_id long, token_ids array<int>",
        [(0, None), (1, [320, None, -1, 10**6, 49407])],
    )
    assert collect_in_id_order(decode_documents(token_ids_df, path), "decoded") == [
        "",
        "a</w> <|endoftext|>",
    ]
    assert encode_documents(make_text_df(spark, []), path).collect() == []


def test_job_digests_match_tokenizer(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    expected = []
    for doc in read_pandas(tiny_dir, "documents").itertuples():
        ids = tokenizer.encode(doc.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, tiny_dir).collect())
    ) == sorted(expected)
