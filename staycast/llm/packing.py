"""Pack tokenized documents into fixed-capacity sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is built from a length histogram of
at most ``capacity`` rows. Each piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staycast.llm.batches import (
    WorkerSingleton,
    Texts,
    to_list_array,
    row_indices,
    with_arrow_columns,
)
from staycast.llm.documents import nest_columns
from staycast.llm.pretokens import TOKEN_ID_DTYPE, CachingEncoder
from staycast.operators.joins import broadcast_if_small
from staycast.operators.ordering import shuffled_ranks
from staycast.sources.scratch import collect_bounded, create_small_table, stage_table

MAX_SEQUENCE_LENGTH = 4096

_PLACEMENT_SCHEMA = "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_token_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split any that exceed ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``tokens`` (token
    ids as little-endian unsigned 32-bit integers).

    A null or empty text yields one piece containing only the EOS token. Rows are split independently, even if their ids
    are null or duplicated. Other columns are dropped. Empty input returns an empty DataFrame.
    """
    encoder = WorkerSingleton(docs.sparkSession, CachingEncoder, tokenizer.to_str())

    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encoder.get().encode(Texts.of(texts))
        ids = np.insert(ids, offsets[1:], eos_token_id)
        offsets = offsets + np.arange(len(offsets))
        piece_offsets = np.concatenate(
            [[0], np.cumsum(-(-np.diff(offsets) // capacity))]
        )
        doc_indices = row_indices(piece_offsets)
        starts = (
            offsets[doc_indices]
            + (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
        )
        pieces = Texts(
            ids.view(np.uint8), np.append(starts, len(ids)) * TOKEN_ID_DTYPE.itemsize
        )
        return [to_list_array(pieces.to_arrow(), piece_offsets)]

    tokenized = with_arrow_columns(
        docs.select("doc_id", "text"), tokenize_batch, "pieces array<binary>", "text"
    )
    return tokenized.select(
        "doc_id", F.posexplode("pieces").alias("piece", "tokens")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr(f"length(tokens) div {TOKEN_ID_DTYPE.itemsize}").alias("length"),
        "tokens",
    )


def solve_subset_sum(
    lengths: list[int], counts: Mapping[int, int], target: int
) -> list[int]:
    """Return the piece lengths with the largest sum not exceeding ``target``.

    ``lengths`` lists the lengths available in ``counts``, in ascending order. Reachable sums are tracked in a bitset,
    where bit ``s`` is set if the pieces tried so far can sum to ``s``. Long pieces are tried first and the search stops
    at the first exact fit, which saves short pieces for filling later bins.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for i in reversed(range(bisect_right(lengths, target))):
        length = lengths[i]
        for _ in range(min(counts[length], target // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> target:
            break
    selected = []
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Fill bins with minimum slack, yielding each packing pattern (piece counts by length) and how many bins use it.

    Each bin starts with the longest remaining piece (Fleszar and Hindi, 2002). A pattern stays optimal until its pieces
    run out, so all its bins are allocated at once and the running time does not grow with the corpus.
    """
    counts = Counter(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        pattern = Counter(
            [longest, *solve_subset_sum(lengths, counts, capacity - longest)]
        )
        counts[longest] += 1
        n_bins = min(counts[length] // n for length, n in pattern.items())
        for length, n in pattern.items():
            counts[length] -= n * n_bins
            if not counts[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, n_bins


def _plan_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks assigned to each length in each packing pattern."""
    assigned_counts, n_sequences = Counter(), 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            yield {
                "length": length,
                "first_rank": assigned_counts[length] + 1,
                "last_rank": assigned_counts[length] + n * n_bins,
                "per_sequence": n,
                "first_sequence": n_sequences,
                "first_offset": offset,
            }
            assigned_counts[length] += n * n_bins
            offset += n * length
        n_sequences += n_bins


def assign_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``. Sequences have no gaps.

    Pieces of equal length are ordered by row hash, so the assignment is deterministic. Duplicate rows get separate slots.
    Existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    rows = stage_table(
        nest_columns(pieces).withColumn("length", F.col("row.length").cast("long"))
    )
    histogram = dict(
        collect_bounded(
            rows.groupBy("length").count(), capacity, "different lengths of pieces"
        )
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    placements = broadcast_if_small(
        create_small_table(
            pieces.sparkSession,
            list(_plan_placements(histogram, capacity)),
            _PLACEMENT_SCHEMA,
        )
    )

    # Use about sqrt(n) buckets for the n pieces of the most common length, to keep both ranking levels small.
    bucket_bits = max(histogram.values(), default=0).bit_length() // 2 + 1
    hashed = rows.withColumn("identity", F.xxhash64(F.to_json("row")))
    ranked = shuffled_ranks(
        hashed, ["length"], "identity", seed=0, bucket_bits=bucket_bits
    )
    assigned = ranked.join(placements, "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: ``sequence_id``, ``n_tokens``, ``tokens`` and ordered ``pieces``."""
    piece_struct = F.struct("offset", "doc_id", "piece", "length", "tokens")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "pieces.tokens", F.lit(b""), lambda acc, tokens: F.concat(acc, tokens)
        ).alias("tokens"),
        F.transform("pieces", lambda piece: piece.dropFields("tokens")).alias("pieces"),
    )
