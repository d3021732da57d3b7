"""Check encoding, decoding and token counts against the reference tokenizer libraries run on unchunked text."""

import base64
import hashlib
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from staycast.llm import byte_bpe, queries, token_counts
from staycast.llm.batches import Texts
from staycast.llm.id_cache import MAX_CACHED_BYTES, TokenIdCache
from staycast.llm.pretokens import CachingEncoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import table, collect_sorted_tuples

FRAGMENTS = [
    *" \n\t.,'!|>a1sZé漢  　\u0085́\x1f😀Σ",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.characters(codec="utf-8")), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def by_ranks():
    lines = tokenizer_path(queries.BYTE_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def converted():
    return byte_bpe.tokenizer_from_ranks(tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def encoder(request):
    return CachingEncoder(queries.load_tokenizer(request.param).to_str())


def encode_texts(encoder: CachingEncoder, texts: list[str]) -> list[list[int]]:
    ids, bounds = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    return [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]


def encode_unchunked(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400, database=None, derandomize=True)
@given(st.lists(TEXTS, max_size=4))
def test_pre_tokenization_preserves_ids(encoder, texts):
    assert encode_texts(encoder, texts) == [
        encode_unchunked(encoder.tokenizer, text) for text in texts
    ]


@settings(deadline=None, max_examples=400, database=None, derandomize=True)
@given(TEXTS)
def test_tokenizer_from_ranks_matches_tiktoken(converted, by_ranks, text):
    assert encode_unchunked(converted, text) == by_ranks.encode_ordinary(text)


def test_split_deduplicates_repeated_words(encoder):
    assert encoder.split(Texts.of(pa.array(["so, so, so"]))).distinct.to_pylist() == [
        b"so",
        b",",
        b" so",
    ]


def test_context_dependent_tokenizer_falls_back_to_unchunked_text():
    tokenizer = queries.load_tokenizer(queries.BYTE_TOKENIZER)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert encode_texts(CachingEncoder(tokenizer.to_str()), ["so, so"]) == [
        encode_unchunked(tokenizer, "so, so")
    ]


def test_split_deduplicates_words_at_line_start(encoder):
    assert encoder.split(Texts.of(pa.array(["zé.\nzé.\nzé"]))).distinct.to_pylist() == [
        "zé".encode(),
        b".\n",
    ]


def test_splitting_around_line_breaks_preserves_ids(encoder):
    texts = [
        "".join(characters) for characters in product("\n .aé×'\u00a0\u2028", repeat=5)
    ]
    expected = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert encode_texts(encoder, texts) == [encoding.ids for encoding in expected]


def test_words_split_by_added_tokens_match_unchunked_ids():
    tokenizer = queries.load_tokenizer(queries.BYTE_TOKENIZER)
    tokenizer.add_tokens(["kale"])
    texts = [" bakalemi one", " one two", " two fikale"]
    assert encode_texts(CachingEncoder(tokenizer.to_str()), texts) == [
        encode_unchunked(tokenizer, text) for text in texts
    ]


def test_full_cache_preserves_ids(encoder):
    small_cache_encoder = CachingEncoder(encoder.tokenizer.to_str(), max_cached=20)
    for seed in [0, 1, 2, 3] * 2:
        assert encode_texts(small_cache_encoder, [generate_text(seed, 50)]) == [
            encode_unchunked(encoder.tokenizer, generate_text(seed, 50))
        ]


def test_cache_skips_oversized_pre_tokens():
    cache = TokenIdCache()
    pre_tokens = pa.array(
        [b" a", b"b", b"x" * (MAX_CACHED_BYTES + 1)], pa.large_binary()
    )
    assert cache.find(pre_tokens).null_count == 3
    cache.add(pre_tokens, pa.array([b"1234", b"", b"5678"], pa.large_binary()))
    assert cache.find(pre_tokens).to_pylist() == [b"1234", b"", None]


@settings(deadline=None, max_examples=200, database=None, derandomize=True)
@given(st.lists(st.lists(st.binary(max_size=70), unique=True)), st.integers(1, 12))
def test_cache_lookup_returns_correct_ids_or_misses(batches, capacity):
    cache, seen_keys = TokenIdCache(capacity), []
    for batch in batches:
        cache.add(
            pa.array(batch, pa.large_binary()),
            pa.array([key * 2 for key in batch], pa.large_binary()),
        )
        seen_keys += batch
        cached_ids = cache.find(pa.array(seen_keys, pa.large_binary())).to_pylist()
        assert all(
            ids in (None, key * 2)
            for key, ids in zip(seen_keys, cached_ids, strict=True)
        )


def test_edge_case_rows_round_trip_with_offsets(spark, converted, by_ranks):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(
            add_colliding_columns(documents(spark, rows), "ids"), converted
        ),
        converted,
    )
    decoded_rows = decoded_df.toArrow().to_pylist()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        text = row["text"] or ""
        assert row["ids"] == by_ranks.encode_ordinary(text)
        assert [
            (span["start"], span["end"]) for span in row["offsets"]
        ] == converted.encode(text).offsets
        assert (row["decoded"], row["decoded_text"], row["row"]) == (
            text.encode(),
            text,
            "mine",
        )


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, converted, by_ranks
):
    ids = by_ranks.encode_ordinary("a😀")
    ids_df = table(
        spark,
        "n int, ids array<int>",
        enumerate([ids, ids[:-1], [ids[0], None, -1, 10**6], [], None]),
    )
    assert [
        text
        for _, text in collect_sorted_tuples(
            byte_bpe.decode(ids_df, converted), "n", "decoded_text"
        )
    ] == ["a😀", "a�", "a���", "", ""]


def test_token_counts_are_exact_with_populated_or_empty_length_table(spark):
    tokenizer = queries.load_tokenizer(queries.BYTE_TOKENIZER)
    docs_df = add_colliding_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]),
        "n_tokens",
    )
    expected = {
        text: len(encode_unchunked(tokenizer, text))
        for text in [*EDGE_CASE_TEXTS, "no id"]
    }
    for sample_df in (docs_df, docs_df.limit(0)):
        counts_df = token_counts.count_tokens(
            docs_df, tokenizer, token_counts.build_length_table(sample_df, tokenizer)
        )
        assert dict(counts_df.select("text", "n_tokens").collect()) == expected
    assert_colliding_columns_preserved(counts_df)


def test_length_table_contains_only_frequent_pre_tokens(spark):
    tokenizer = queries.load_tokenizer(queries.BYTE_TOKENIZER)
    length_table = token_counts.build_length_table(
        documents(spark, [(1, "a kalemi kalemi")]), tokenizer
    )
    lookup_keys = pa.array([b" kalemi", b" other"], pa.large_binary())
    assert length_table.find(lookup_keys).tolist() == [
        len(encode_unchunked(tokenizer, " kalemi")),
        -1,
    ]


def test_empty_input_returns_no_rows(spark, converted):
    empty_df = documents(spark, [])
    assert (
        byte_bpe.decode(byte_bpe.encode(empty_df, converted), converted).collect() == []
    )
    assert token_counts.count_tokens(empty_df, converted).collect() == []


def test_queries_return_hashes_and_counts_for_every_document(
    spark, small_dir, by_ranks, converted
):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    rows = [
        (doc["doc_id"], doc["text"], by_ranks.encode_ordinary(doc["text"]))
        for doc in docs
    ]
    spans = [(doc_id, converted.encode(text).offsets) for doc_id, text, _ in rows]
    offsets_df = table(
        spark, "doc_id long, offsets array<struct<start: int, end: int>>", spans
    )
    offset_hashes = dict(offsets_df.selectExpr("doc_id", "xxhash64(offsets)").collect())
    assert collect_sorted_tuples(queries.byte_bpe_round_trip(spark, small_dir)) == [
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(text),
            offset_hashes[doc_id],
        )
        for doc_id, text, ids in rows
    ]
    assert collect_sorted_tuples(queries.token_counts(spark, small_dir)) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in rows
    ]
