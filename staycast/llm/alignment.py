"""Aligning two tokenizations of the same texts, as distilling a model into one with another vocabulary needs.

A is a byte-level tokenizer and B a SentencePiece model; both read a space and then the text. The byte offsets at which
both end a token cut the tokens into *groups*. The two tokens that end a group are a *link*.

Neither vocabulary reaches from a word into the space after it, so texts are cut there, and a worker aligns each
distinct segment once. Its result is a run of *marks*: group by group, twice each A id, then twice each B id plus one.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from staycast.llm.batches import (
    WorkerSingleton,
    Texts,
    iter_chunks,
    limit_batch_size,
    to_list_array,
    row_sums,
    to_struct_list_array,
)
from staycast.llm.documents import join_lookup
from staycast.llm.id_cache import TokenIdCache
from staycast.llm.pretokens import is_visible
from staycast.llm.token_spans import ByteLevelSpanEncoder, SentencePieceSpanEncoder
from staycast.sources.scratch import stage_table, stage_with_cleanup

# What :func:`align_tokens` can say about a text.
OUTPUTS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "groups": "array<struct<a_end: int, b_end: int, byte_end: int>>",
    "links": "array<struct<a_id: int, b_id: int>>",
    "notation": "string",
}

_MARK_DTYPE = np.dtype("<i4")
_BYTES_PER_CALL = 2**13
# What follows an id in the notation: within its side of a group, after A, after B, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")


def _add_prefix_space(texts: Texts) -> Texts:
    """The texts with a space before each that is not empty."""
    filled = np.diff(texts.bounds) > 0
    data = np.insert(texts.data, texts.bounds[:-1][filled], ord(" "))
    return Texts(data, texts.bounds + np.append(0, np.cumsum(filled)))


def _is_space_after_word(data: np.ndarray) -> np.ndarray:
    """For each byte but the first, whether it is a space after a visible character."""
    return is_visible(data)[:-1] & (data[1:] == ord(" "))


class Aligner:
    """Both tokenizers, and a bounded memory of the segments that they have aligned.

    If some token does reach across a cut, ``may_cut`` is false, and the tokenizers are given whole texts.
    """

    def __init__(self, definition: str, model: bytes):
        self._sides = ByteLevelSpanEncoder(definition), SentencePieceSpanEncoder(model)
        self._cache = TokenIdCache()
        tokens = b"\n\n".join(
            token for side in self._sides for token in side.spellings.to_pylist()
        )
        self.may_cut = not _is_space_after_word(np.frombuffer(tokens, np.uint8)).any()
        self.a_lengths = self._sides[0].lengths

    @cached_property
    def written_ids(self) -> pa.Array:
        """Every id in decimal, once with each of the separators."""
        n_ids = max(len(side.lengths) for side in self._sides)
        return pa.array(
            (f"{number}{after}" for number in range(n_ids) for after in _SEPARATORS),
            pa.large_string(),
        )

    def marks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The marks of all texts, and the bounds between them. A text has none unless both sides spell it exactly."""
        spaced = _add_prefix_space(Texts.of(texts))
        cut = np.zeros(len(spaced.data) + 1, bool)
        cut[1:-1] = _is_space_after_word(spaced.data) & self.may_cut
        # B would make nothing of a space by itself.
        cut[spaced.bounds - 1] = False
        cut[spaced.bounds] = True
        cuts = np.flatnonzero(cut)
        segments = Texts(spaced.data, cuts).to_arrow().dictionary_encode()
        firsts = np.searchsorted(cuts, spaced.bounds)

        packed = Texts.of(self._packed(segments.dictionary).take(segments.indices))
        marks = packed.data.view(_MARK_DTYPE)
        sizes = np.diff(packed.bounds[firsts]) // _MARK_DTYPE.itemsize
        is_spelt = row_sums(np.diff(packed.bounds) == 0, firsts) == 0
        return marks[np.repeat(is_spelt, sizes)], np.append(
            0, np.cumsum(sizes * is_spelt)
        )

    def _packed(self, segments: pa.Array) -> pa.Array:
        known = self._cache.find(segments)
        if not known.null_count:
            return known
        unseen = segments.filter(known.is_null())
        joined = Texts.of(unseen)
        # Segments share a call of the libraries where a cut would part them again.
        ends_call = ~(is_visible(joined.data)[joined.bounds[1:] - 1] & self.may_cut)
        ends_call |= np.diff(joined.bounds // _BYTES_PER_CALL) > 0
        calls = pairwise([0, *(np.flatnonzero(ends_call[:-1]) + 1), len(unseen)])
        aligned = pa.concat_arrays(
            [self._from_spans(unseen[first:end]) for first, end in calls]
        )
        self._cache.add(unseen, aligned)
        return pc.replace_with_mask(known, known.is_null(), aligned)

    def _from_spans(self, segments: pa.Array) -> pa.Array:
        """The packed marks of segments that are tokenized as one text; none for a segment that a side misspells."""
        joined, is_spelt = Texts.of(segments), True
        a, b = spans = [side.spans(joined.data.tobytes()) for side in self._sides]
        bounds = [np.searchsorted(own.ends, joined.bounds, "right") for own in spans]
        for side, own, firsts in zip(self._sides, spans, bounds):
            spelt = Texts.of(side.spellings.take(own.ids))
            is_spelt = pc.and_(
                is_spelt,
                pc.equal(Texts(spelt.data, spelt.bounds[firsts]).to_arrow(), segments),
            )

        cuts = a.ends[np.isin(a.ends, b.ends, kind="table")]
        in_groups = np.argsort(
            np.searchsorted(cuts, np.concatenate([a.ends, b.ends])), kind="stable"
        )
        marks = np.concatenate([2 * a.ids, 2 * b.ids + 1]).astype(_MARK_DTYPE)[
            in_groups
        ]
        return pc.if_else(
            is_spelt,
            Texts(marks.view(np.uint8), sum(bounds) * _MARK_DTYPE.itemsize).to_arrow(),
            b"",
        )


class _Alignment:
    """The marks of some texts, with one method for each of the :data:`OUTPUTS`."""

    def __init__(self, aligner: Aligner, texts: pa.Array):
        marks, self._bounds = aligner.marks(texts)
        self._aligner = aligner
        self._ids = marks >> 1
        self._is_b = (marks & 1).astype(bool)
        last_of_side = np.flatnonzero(self._is_b != np.append(self._is_b[1:], False))
        self._last_a = last_of_side[::2]
        self._last_b = last_of_side[1::2]
        self._group_bounds = np.searchsorted(self._last_b, self._bounds)
        self._b_so_far = np.append(0, np.cumsum(self._last_b - self._last_a))
        self._b_bounds = self._b_so_far[self._group_bounds]
        self._a_bounds = self._bounds - self._b_bounds

    def n_a(self) -> pa.Array:
        return pa.array(np.diff(self._a_bounds))

    def n_b(self) -> pa.Array:
        return pa.array(np.diff(self._b_bounds))

    def n_groups(self) -> pa.Array:
        return pa.array(np.diff(self._group_bounds))

    def a_ids(self) -> pa.Array:
        return to_list_array(self._ids[~self._is_b], self._a_bounds)

    def b_ids(self) -> pa.Array:
        return to_list_array(self._ids[self._is_b], self._b_bounds)

    def groups(self) -> pa.Array:
        a_so_far = np.append(0, self._last_b + 1) - self._b_so_far
        bytes_so_far = np.append(
            0, np.cumsum(self._aligner.a_lengths[self._ids[~self._is_b]])
        )[a_so_far]
        first = np.repeat(self._group_bounds[:-1], np.diff(self._group_bounds))
        totals = {"a_end": a_so_far, "b_end": self._b_so_far, "byte_end": bytes_so_far}
        return to_struct_list_array(
            self._group_bounds,
            **{name: own[1:] - own[first] for name, own in totals.items()},
        )

    def links(self) -> pa.Array:
        return to_struct_list_array(
            self._group_bounds,
            a_id=self._ids[self._last_a],
            b_id=self._ids[self._last_b],
        )

    def notation(self) -> pa.Array:
        after = np.zeros(len(self._ids), np.int32)
        after[self._last_a], after[self._last_b] = _SEPARATORS.index(
            "|"
        ), _SEPARATORS.index(";")
        after[self._bounds[self._bounds > 0] - 1] = _SEPARATORS.index("")
        written = Texts.of(
            self._aligner.written_ids.take(self._ids * len(_SEPARATORS) + after)
        )
        return (
            Texts(written.data, written.bounds[self._bounds])
            .to_arrow()
            .view(pa.large_string())
        )


def align_tokens(
    docs: DataFrame,
    a: Tokenizer,
    b_model: bytes,
    outputs: Sequence[str] = tuple(OUTPUTS),
) -> DataFrame:
    """Each row's ``doc_id`` and the chosen ``outputs`` for its whole text, without a shuffle.

    ``a_ids`` and ``b_ids`` are the tokens. Each of the ``groups`` says how many of them, and how many bytes of the
    space and the text, lie up to its end. ``links`` are the ids that end each group. ``notation`` writes the groups as
    ``a1,a2|b1;a3|b2,b3``.

    A text has no tokens if it is null or empty, or if either side's tokens do not spell it, as B's do not for U+2581.
    Every row is aligned by itself, whatever its id or length, so repeated rows repeat. Other columns are left out,
    whatever their names, and an empty table stays empty.
    """
    limit_batch_size(docs.sparkSession)
    aligner = WorkerSingleton(docs.sparkSession, Aligner, a.to_str(), b_model)
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    added = StructType.fromDDL(", ".join(f"{name} {OUTPUTS[name]}" for name in outputs))
    schema = StructType([texts.schema["doc_id"], *added])
    layout = to_arrow_schema(schema)

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunks(batch["text"]):
                found = _Alignment(aligner.get(), batch["text"][rows])
                columns = [
                    batch["doc_id"][rows],
                    *(getattr(found, name)() for name in outputs),
                ]
                yield pa.record_batch(columns, layout.names).cast(layout)

    return texts.mapInArrow(align, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often, ``n``, the ``links`` of all rows hold each ``a_id`` and ``b_id``, and if that ``is_best`` for B's id.

    Ties are all best. Linked tokens end together, so one is a suffix of the other. However large the corpus, there are
    therefore at most about as many rows as both vocabularies have bytes.
    """
    pairs = stage_table(
        aligned.select(F.inline("links"))
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("n"))
    )
    highest = pairs.groupBy("b_id").agg(F.max("n").alias("highest"))
    return pairs.join(highest, "b_id").selectExpr(
        "a_id", "b_id", "n", "n = highest AS is_best"
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace each row's ``links`` by how usual they are in the whole table, as :func:`link_counts` has it.

    ``n_links`` counts them, ``n_best`` counts the best ones, and ``count_sum`` adds up their counts. All three are 0
    for a row without links. Repeated rows each count. Other columns stay, unless they are named like one of these.
    """

    def compute() -> DataFrame:
        others = F.struct("*").withField("n_links", F.lit(0)).dropFields("links")
        rows = stage_table(
            aligned.select(
                others.alias("row"),
                "links",
                F.monotonically_increasing_id().alias("key"),
            )
        )
        pair = F.expr("shiftleft(bigint(a_id), 32) + b_id AS pair")
        counts = stage_table(count_links(rows).select(pair, "n", "is_best"))
        links = join_lookup(
            rows.select("key", F.inline("links")).select("key", pair),
            counts,
            "pair",
            "inner",
        )
        figures = {
            "n_links": F.count("*"),
            "n_best": F.count_if("is_best"),
            "count_sum": F.sum("n"),
        }
        rated = links.groupBy("key").agg(
            *[figure.alias(name) for name, figure in figures.items()]
        )
        row = F.col("row")
        for name in figures:
            row = row.withField(name, F.zeroifnull(name))
        return rows.join(rated, "key", "left").select(row.alias("row")).select("row.*")

    return stage_with_cleanup(aligned.sparkSession, compute)
