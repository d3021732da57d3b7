import math
import zlib
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm import packing, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_colliding_columns
from tests.support import table, collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer(queries.WORD_TOKENIZER)


def split_into_pieces(
    tokenizer, text: str | None, capacity: int
) -> list[tuple[int, int, int, bytes]]:
    token_ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )
    chunks = [
        (start, token_ids[start : start + capacity])
        for start in range(0, len(token_ids), capacity)
    ]
    return [
        (piece_idx, start, len(chunk), chunk.tobytes())
        for piece_idx, (start, chunk) in enumerate(chunks)
    ]


def get_sequence_lengths(packed) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = []
    for _, pieces in groupby(
        collect_sorted_tuples(packed, "sequence_id", "offset", "length"),
        lambda piece: piece[0],
    ):
        sequence_lengths.append(0)
        for _, offset, length in pieces:
            assert offset == sequence_lengths[-1]
            sequence_lengths[-1] += length
    return sequence_lengths


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 40), max_size=9), st.integers(0, 60))
def test_subset_sum_matches_brute_force(lengths, capacity):
    selected = packing.solve_subset_sum(
        sorted(set(lengths)), Counter(lengths), capacity
    )
    sums = [
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    ]
    assert Counter(selected) <= Counter(lengths)
    assert sum(selected) == max(total for total in sums if total <= capacity)


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12)))
def test_bin_plan_assigns_every_piece_once_at_any_scale(histogram):
    assigned_counts = Counter()
    for contents, n_bins in packing.plan_bins(histogram, 50):
        assert sum(length * n for length, n in contents.items()) <= 50
        assigned_counts.update({length: n * n_bins for length, n in contents.items()})
    assert assigned_counts == histogram


def test_minimum_bin_slack_beats_first_fit_decreasing():
    assert (
        sum(n_bins for _, n_bins in packing.plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10))
        == 2
    )


def test_edge_case_rows_are_split_packed_and_assembled_without_loss(spark, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, "a " * 127),
        (21, "a " * 128),
    ]
    pieces = packing.tokenize_and_split(
        add_colliding_columns(documents(spark, rows), "piece", "tokens"),
        tokenizer,
        1,
        capacity=128,
    )
    packed = packing.assign_sequences(pieces, capacity=128)
    assert Counter(
        collect_sorted_tuples(packed, "doc_id", "piece", "start", "length", "tokens")
    ) == Counter(
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in split_into_pieces(tokenizer, text, 128)
    )
    assert max(get_sequence_lengths(packed)) == 128
    sequences = dict(
        packing.assemble_sequences(packed).select("sequence_id", "tokens").collect()
    )
    for piece in packed.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.tokens)


def test_equal_length_pieces_are_packed_the_same_regardless_of_partitioning(spark):
    pieces = table(
        spark,
        "doc_id long, length long, offset string",
        [(n, 3 + n % 2, "mine") for n in range(200)],
    )
    packed = packing.assign_sequences(pieces, capacity=7)
    assert get_sequence_lengths(packed) == [7] * 100
    assert collect_sorted_tuples(packed) == collect_sorted_tuples(
        packing.assign_sequences(pieces.repartition(5), capacity=7)
    )


def test_empty_table_has_no_sequences(spark, tokenizer):
    packed = packing.assign_sequences(
        packing.tokenize_and_split(documents(spark, []), tokenizer, 1)
    )
    assert packing.assemble_sequences(packed).collect() == []


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.assign_sequences(table(spark, "length long", [(9,)]), capacity=8)


def test_packed_pieces_query_uses_near_optimal_sequence_count(
    spark, medium_dir, tokenizer
):
    packed = queries.packed_pieces(spark, medium_dir)
    docs = (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    assert collect_sorted_tuples(
        packed, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [
        (doc["doc_id"], *metadata, zlib.crc32(tokens))
        for doc in docs
        for *metadata, tokens in split_into_pieces(tokenizer, doc["text"], 4096)
    ]
    sequence_lengths = get_sequence_lengths(packed)
    assert max(sequence_lengths) <= 4096
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
