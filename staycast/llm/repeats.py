"""Corpus-wide span deduplication based on line or paragraph hashes.

Each unit (line or paragraph) is normalised and hashed, and units are grouped by digest across the corpus. The first
occurrence in the lowest-ranked document is kept; the others are removed and their original offsets are reported. Short
phrases can recur by chance, so a very short unit counts as a duplicate only if it occurs several times in the corpus.
A unit with no letter or digit, such as a closing brace or a table separator, is structural and never a duplicate.

Line hashes miss passages pasted into the middle of a line. To catch those, every sliding window of a few dozen words
is also treated as a unit and deduplicated the same way.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.batches import (
    Texts,
    iter_keyed_texts,
    row_indices,
    row_sums,
    to_struct_list_array,
    with_arrow_columns,
)
from staycast.llm.documents import with_unique_key, join_lookup, select_keyed_texts
from staycast.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    BucketShuffle,
    choose_bucket_count,
    batch_records,
)
from staycast.llm.words import (
    WordSpans,
    hash_windows,
    hash_words,
    find_line_starts,
    is_run_start,
    split_words,
)
from staycast.session import shuffles_released
from staycast.sources.scratch import stage_table

# Record layouts for a run of words in a document, and for a unit (a run with its digest). A unit's bucket comes from a
# second, independent hash. Its quorum is the minimum number of occurrences for the later ones to count as duplicates.
_RUN_FIELDS = (("key", "<i8"), ("first", "<i4"), ("n_words", "<i4"), ("kind", "u1"))
_UNIT_FIELDS = (("digest", "<u8"), *_RUN_FIELDS, ("quorum", "u1"))
_RUNS_SCHEMA = "array<struct<first: long, end: long, kind: byte>>"
_BYTES_PER_WORD = 6

# Kinds of removed span, in increasing precedence. A span merged from several kinds takes the last one listed here.
UNIT_KINDS = ("short_line", "line", "passage")
_SHORT_LINE, _LINE, _PASSAGE = range(len(UNIT_KINDS))


@dataclass(frozen=True)
class SpanDedupConfig:
    """Span deduplication settings. Units match if they have the same words, ignoring whitespace and ASCII case.

    A unit is a line (or, with ``paragraphs``, a block between blank lines) containing a letter or digit. Units of at
    least ``min_words`` words are always deduplicated. Shorter ones are deduplicated, keeping the first occurrence, only
    if they occur at least ``min_occurrences`` times in the corpus. Every window of ``passage_words`` consecutive words
    is also a unit and is always deduplicated; set it to None to disable passage matching.
    """

    paragraphs: bool = False
    min_words: int = 5
    passage_words: int | None = 50
    min_occurrences: int = 5

    def __post_init__(self):
        if not 2 <= self.min_occurrences <= 255:
            raise ValueError("min_occurrences must be from 2 to 255")


def _extract_units(
    keys: np.ndarray, texts: Texts, config: SpanDedupConfig, shuffle: BucketShuffle
) -> Iterator[np.ndarray]:
    words = split_words(texts)
    hashes = hash_words(texts, words)
    doc_indices = row_indices(words.bounds)

    def build_records(
        first: np.ndarray,
        digest: np.ndarray,
        bucket_hash: np.ndarray,
        **fields: np.ndarray | int,
    ) -> np.ndarray:
        unit_docs = doc_indices[first]
        return shuffle.records(
            bucket_hash,
            digest=digest,
            key=keys[unit_docs],
            first=first - words.bounds[unit_docs],
            **fields,
        )

    first = find_line_starts(texts, words, 2 if config.paragraphs else 1)
    n_words = np.diff(first, append=len(hashes))
    is_short = n_words < config.min_words
    rules = {
        "quorum": np.where(is_short, config.min_occurrences, 2),
        "kind": np.where(is_short, _SHORT_LINE, _LINE),
    }
    digests = b"".join(
        xxhash.xxh3_128_digest(hashes[i : i + n])
        for i, n in zip(first, n_words, strict=True)
    )
    lines = (
        Texts(texts.data, np.append(words.starts[first], len(texts.data)))
        .to_arrow()
        .view(pa.large_string())
    )
    has_alphanumeric = pc.match_substring_regex(lines, r"[\pL\pN]").to_numpy(
        zero_copy_only=False
    )
    yield build_records(
        first, *np.frombuffer(digests, "<u8").reshape(-1, 2).T, n_words=n_words, **rules
    )[has_alphanumeric]

    if width := config.passage_words:
        first = np.flatnonzero(
            np.arange(len(hashes)) + width <= words.bounds[doc_indices + 1]
        )
        hash_halves = (
            hash_windows(word_hashes, width)[first] for word_hashes in (hashes, ~hashes)
        )
        yield build_records(first, *hash_halves, n_words=width, quorum=2, kind=_PASSAGE)


def _flag_duplicate_units(units: np.ndarray) -> np.ndarray:
    """Return a mask of the units that duplicate a lower-ranked unit, in groups that reach their quorum.

    Lowers the quorum of each such group's first unit in place, so that it still applies once the duplicates are dropped.
    """
    by_digest = np.argsort(units["digest"])
    is_digest_start = is_run_start(units["digest"][by_digest])
    candidate_indices = by_digest[~(is_digest_start & np.roll(is_digest_start, -1))]
    candidates = units.take(candidate_indices)
    by_rank = np.lexsort(
        [candidates[name] for name in ("first", "key", "bucket", "digest")]
    )
    is_group_start = is_run_start(candidates["digest"][by_rank]) | is_run_start(
        candidates["bucket"][by_rank]
    )
    ranked_indices = candidate_indices[by_rank]
    group_starts = np.flatnonzero(is_group_start)
    group_sizes = np.diff(group_starts, append=len(ranked_indices))
    meets_quorum = group_sizes >= np.minimum.reduceat(
        candidates["quorum"][by_rank], group_starts
    )
    units["quorum"][ranked_indices[group_starts[meets_quorum]]] = 2
    is_duplicate = np.zeros(len(units), bool)
    is_duplicate[ranked_indices] = ~is_group_start & np.repeat(
        meets_quorum, group_sizes
    )
    return is_duplicate


def _merged(runs: np.ndarray) -> np.ndarray:
    """Sort word runs and merge the adjacent or overlapping ones within each document."""
    doc_indices = np.unique(runs["key"], return_inverse=True)[1].astype(np.int64)
    start = (doc_indices << 32) + runs["first"]
    order = np.argsort(start)
    runs, start = runs.take(order), start[order]
    max_end = np.maximum.accumulate(start + runs["n_words"])
    is_group_start = start > np.append(-1, max_end[:-1])[: len(start)]
    merged = runs[is_group_start]
    merged["n_words"] = max_end[np.roll(is_group_start, -1)] - start[is_group_start]
    merged["kind"] = np.maximum.reduceat(runs["kind"], np.flatnonzero(is_group_start))
    return merged


def _find_duplicate_runs(texts: DataFrame, config: SpanDedupConfig) -> DataFrame:
    """Return the ``key`` and duplicate word ``runs`` of each document that contains duplicates."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = choose_bucket_count(texts.sparkSession, n_bytes // _BYTES_PER_WORD)
    digest_shuffle = BucketShuffle(_UNIT_FIELDS, n_buckets)
    doc_shuffle = BucketShuffle(_RUN_FIELDS, n_buckets)

    def hash_and_combine(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        # Map-side combine: of a batch's duplicates, only the first occurrence is shuffled by digest. The rest are sent
        # as merged runs with the sentinel digest 0, so each batch emits a digest fewer times than its quorum.
        for units in batch_records(
            part
            for chunk in iter_keyed_texts(batches)
            for part in _extract_units(*chunk, config, digest_shuffle)
        ):
            is_duplicate = _flag_duplicate_units(units)
            duplicate_runs = _merged(units[is_duplicate])
            yield units[~is_duplicate]
            yield digest_shuffle.records(
                duplicate_runs["key"],
                digest=0,
                quorum=2,
                **{name: duplicate_runs[name] for name, _ in _RUN_FIELDS},
            )

    def iter_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        retained = np.empty(0, digest_shuffle.record)
        for batch in batch_records(digest_shuffle.unpack(batches), at_once=2):
            units = np.concatenate([retained, batch])
            is_duplicate = _flag_duplicate_units(units) | (units["digest"] == 0)
            retained, duplicates = units[~is_duplicate], units[is_duplicate]
            yield doc_shuffle.records(
                duplicates["key"], **{name: duplicates[name] for name, _ in _RUN_FIELDS}
            )

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from doc_shuffle.pack(iter_duplicates(batches))

    def collect_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _merged(np.concatenate(list(doc_shuffle.unpack(batches))))
        doc_starts = np.flatnonzero(is_run_start(runs["key"]))
        first = runs["first"].astype(np.int64)
        kind = runs["kind"].astype(np.int8)
        run_lists = to_struct_list_array(
            np.append(doc_starts, len(runs)),
            first=first,
            end=first + runs["n_words"],
            kind=kind,
        )
        yield pa.record_batch({"key": runs["key"][doc_starts], "runs": run_lists})

    # The map-side combine depends on which rows share a batch, so sort them to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("key")
    by_digest = digest_shuffle.deliver(
        sorted_texts.mapInArrow(
            lambda batches: digest_shuffle.pack(hash_and_combine(batches)),
            PACKED_RECORDS_SCHEMA,
        )
    )
    by_document = doc_shuffle.deliver(
        by_digest.applyInArrow(find_bucket_duplicates, PACKED_RECORDS_SCHEMA)
    )
    return by_document.applyInArrow(collect_runs, f"key long, runs {_RUNS_SCHEMA}")


def _runs_to_byte_spans(
    texts: Texts, words: WordSpans, doc_indices: np.ndarray, runs: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word runs to byte spans, including the whitespace on one side so the side with more newlines is kept."""
    first, end = (
        runs.field(name).to_numpy() + words.bounds[doc_indices]
        for name in ("first", "end")
    )
    at_doc_start = first == words.bounds[doc_indices]
    at_doc_end = end == words.bounds[doc_indices + 1]
    inner_start = words.starts[first]
    inner_end = words.ends[end - 1]
    outer_start = np.where(
        at_doc_start, texts.bounds[doc_indices], words.ends[first - 1]
    )
    outer_end = np.where(
        at_doc_end, texts.bounds[doc_indices + 1], words.starts.take(end, mode="clip")
    )

    line_breaks = np.flatnonzero(texts.data == ord("\n"))
    breaks_before, _, breaks_after = np.diff(
        np.searchsorted(line_breaks, [outer_start, inner_start, inner_end, outer_end]),
        axis=0,
    )
    extend_left = at_doc_end | (~at_doc_start & (breaks_after > breaks_before))
    return np.where(extend_left, outer_start, inner_start), np.where(
        at_doc_start | ~extend_left, outer_end, inner_end
    )


def _remove_runs(column: pa.Array, runs: pa.Array) -> list[pa.Array]:
    """Return the texts with the word runs removed, and the removed spans as code point offsets."""
    texts = Texts.of(column)
    bounds = np.append(0, np.cumsum(pc.list_value_length(runs).fill_null(0).to_numpy()))
    starts, ends = _runs_to_byte_spans(
        texts, split_words(texts), row_indices(bounds), runs.flatten()
    )
    edges = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    retained_bytes = np.concatenate(
        [texts.data[first:end] for first, end in list(pairwise(edges))[::2]]
    )
    deduplicated = Texts(
        retained_bytes,
        texts.bounds - np.append(0, np.cumsum(row_sums(ends - starts, bounds))),
    )
    start, end = texts.character_spans(starts, ends)
    kind = pa.array(UNIT_KINDS).take(runs.flatten().field("kind"))
    return [
        deduplicated.to_arrow(),
        to_struct_list_array(bounds, start=start, end=end, kind=kind),
    ]


def _deduplicate_texts(docs: DataFrame, config: SpanDedupConfig) -> DataFrame:
    """Return each ``row`` with its text deduplicated, along with the ``removed`` spans."""
    corpus = with_unique_key(docs)
    with shuffles_released(docs.sparkSession):
        runs = stage_table(_find_duplicate_runs(select_keyed_texts(corpus), config))
    has_duplicates = F.col("runs").isNotNull()
    text = F.col("row.text")
    schema = "rest binary, removed array<struct<start: long, end: long, kind: string>>"
    deduplicated = with_arrow_columns(
        join_lookup(corpus, runs, "key"),
        _remove_runs,
        schema,
        F.when(has_duplicates, text),
        "runs",
    )
    new_text = F.when(has_duplicates, F.col("rest").cast("string")).otherwise(text)
    return deduplicated.select(
        F.col("row").withField("text", new_text).alias("row"), "removed"
    )


def remove_duplicate_spans(
    docs: DataFrame, config: SpanDedupConfig = SpanDedupConfig()
) -> DataFrame:
    """Remove from each ``text`` the units that occur under a lower ``doc_id`` or earlier in the same text.

    All rows are returned. ``removed`` lists each removed span's ``start`` and ``end``, in code points of the original
    text, and its ``kind``, one of :data:`UNIT_KINDS`. A span includes the whitespace on one side. Units that are both
    very short and rare are kept; see :class:`SpanDedupConfig`.

    Texts are scanned in full, and those without duplicates, including null and empty ones, are unchanged. Null ids rank
    last, and among duplicate rows one keeps its text. Other columns pass through, except that an existing ``removed``
    column is replaced. Empty input gives empty output.
    """
    row = F.col("row").withField("removed", F.col("removed"))
    return _deduplicate_texts(docs, config).select(row.alias("row")).select("row.*")


def drop_duplicate_content(
    docs: DataFrame, config: SpanDedupConfig = SpanDedupConfig()
) -> DataFrame:
    """Like :func:`remove_duplicate_spans`, but keep the input schema and drop documents emptied by deduplication."""
    return (
        _deduplicate_texts(docs, config)
        .filter("size(removed) = 0 OR row.text != ''")
        .select("row.*")
    )
