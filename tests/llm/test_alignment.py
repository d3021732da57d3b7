"""Test token alignment against a reference implementation that tokenizes whole texts and accumulates token lengths."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from staycast.llm import alignment, queries
from staycast.llm.byte_bpe import bytes_to_unicode
from staycast.llm.pretokens import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    add_colliding_columns,
)
from tests.support import collect_sorted_tuples

CHAR_TO_BYTE = {character: byte for byte, character in enumerate(bytes_to_unicode())}


@cache
def definitions():
    return (
        queries.load_tokenizer(queries.BYTE_TOKENIZER),
        tokenizer_path(queries.PIECE_MODEL).read_bytes(),
    )


@cache
def libraries():
    tokenizer_a = queries.load_tokenizer(queries.BYTE_TOKENIZER)
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_proto=definitions()[1])


@cache
def aligner() -> alignment.Aligner:
    return alignment.Aligner(definitions()[0].to_str(), definitions()[1])


def plain_groups(text: str | None) -> list[tuple[list[int], list[int], int]]:
    """Return the reference alignment groups as (A token IDs, B token IDs, end byte offset)."""
    if not text:
        return []
    tokenizer_a, tokenizer_b = libraries()
    ids = tokenizer_a.encode(
        " " + text, add_special_tokens=False
    ).ids, tokenizer_b.encode(text)
    token_bytes = (
        [bytes(map(CHAR_TO_BYTE.get, tokenizer_a.id_to_token(n))) for n in ids[0]],
        [
            (
                bytes.fromhex(tokenizer_b.id_to_piece(n)[3:5])
                if tokenizer_b.is_byte(n)
                else tokenizer_b.id_to_piece(n).replace("▁", " ").encode()
            )
            for n in ids[1]
        ],
    )
    if any(b"".join(tokens) != (" " + text).encode() for tokens in token_bytes):
        return []
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in token_bytes
    )
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    return [
        (ids[0][a_ends[start] : a_ends[end]], ids[1][b_ends[start] : b_ends[end]], end)
        for start, end in zip(boundaries, boundaries[1:])
    ]


def written(groups: list[tuple]) -> str:
    return ";".join(
        ",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b, _ in groups
    )


def score_alignments(groups_by_doc: list[list[tuple]]) -> list[tuple[int, int, int]]:
    links_by_doc = [[(a[-1], b[-1]) for a, b, _ in groups] for groups in groups_by_doc]
    counts = Counter(link for links in links_by_doc for link in links)
    max_counts = Counter()
    for (_, b), n in counts.items():
        max_counts[b] = max(max_counts[b], n)
    return [
        (
            len(links),
            sum(counts[a, b] == max_counts[b] for a, b in links),
            sum(map(counts.get, links)),
        )
        for links in links_by_doc
    ]


CHARACTERS = " \n\t\r\x00\xa0 　▁aé.'語🙂🜚́�"
TEXT_FRAGMENTS = [
    *CHARACTERS,
    " ",
    "   ",
    "the",
    "'s",
    "12",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_groups_match_reference_for_arbitrary_texts(texts):
    actual = alignment._Alignment(aligner(), pa.array(texts, pa.string()))
    assert actual.notation().to_pylist() == [
        written(plain_groups(text)) for text in texts
    ]


def test_mixed_whitespace_tokens_do_not_prevent_splitting():
    assert len(libraries()[0].encode(" \xa0 \xa0").ids) == 1
    assert aligner().may_cut


def test_all_outputs_match_reference_for_edge_cases(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "B reads ▁ as a space", " ", "ends with a space "]
        ),
        (None, "no id"),
        (3, "one"),
    ]
    docs = add_colliding_columns(documents(spark, rows).coalesce(1), "links", "n_a")
    aligned = alignment.align_tokens(docs, *definitions())
    groups_by_doc = [plain_groups(text) for _, text in rows]
    for row, (doc_id, _), groups in zip(
        aligned.toArrow().to_pylist(), rows, groups_by_doc, strict=True
    ):
        sides = [[group[side] for group in groups] for side in (0, 1)]
        a_ids, b_ids = ([n for token_ids in side for n in token_ids] for side in sides)
        ends = zip(
            *(accumulate(map(len, side)) for side in sides),
            (end for _, _, end in groups),
        )
        assert row == {
            "doc_id": doc_id,
            **{
                "n_a": len(a_ids),
                "n_b": len(b_ids),
                "n_groups": len(groups),
                "a_ids": a_ids,
                "b_ids": b_ids,
            },
            "groups": [
                dict(zip(("a_end", "b_end", "byte_end"), offsets)) for offsets in ends
            ],
            "links": [{"a_id": a[-1], "b_id": b[-1]} for a, b, _ in groups],
            "notation": written(groups),
        }
    assert [bool(groups) for groups in groups_by_doc[:3] + groups_by_doc[10:12]] == [
        False,
        False,
        True,
        False,
        True,
    ]

    scored = alignment.score_links(
        add_colliding_columns(aligned.select("links"), "n_best", "n")
    )
    assert collect_sorted_tuples(scored, "n_links", "n_best", "count_sum") == sorted(
        score_alignments(groups_by_doc)
    )
    assert_colliding_columns_preserved(scored)
    assert (
        alignment.score_links(
            alignment.align_tokens(docs.limit(0), *definitions())
        ).collect()
        == []
    )


def test_token_alignments_query_matches_reference(spark, medium_dir):
    docs = (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    groups_by_doc = list(map(plain_groups, docs["text"]))
    expected = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            *scores,
            hashlib.sha256(written(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, groups, scores in zip(
            docs["doc_id"], groups_by_doc, score_alignments(groups_by_doc)
        )
    ]
    assert (
        collect_sorted_tuples(queries.token_alignments(spark, medium_dir)) == expected
    )
