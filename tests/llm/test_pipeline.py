import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from staycast.llm import queries
from staycast.sources.scratch import stage_table
from tests.llm.corpus import replace_random_words, generate_text, add_colliding_columns
from tests.support import table, collect_sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PIECE_COLUMNS = [
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
]


def find_longest_toxic_text(data_dir: str) -> str:
    """Return the longest sample text labelled toxic, excluding low-quality texts, which may have lost their toxic words."""
    docs = pq.read_table(f"{data_dir}/documents.parquet").join(
        pq.read_table(f"{data_dir}/labels.parquet"), "doc_id"
    )
    return max(
        (doc["text"] for doc in docs.to_pylist() if doc["toxic"] and doc["quality"]),
        key=len,
    )


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    passage = generate_text(0, 60)
    long_text = generate_text(5, 30_000)
    rows = [
        (1, find_longest_toxic_text(medium_dir)),
        (2, generate_text(1, 40)),
        (3, generate_text(1, 40).replace("a", "A")),
        (4, generate_text(2, 200)),
        (5, replace_random_words(generate_text(2, 200), 0, 2)),
        (6, f"{generate_text(3, 80)} {passage}"),
        (7, f"start {passage} {generate_text(4, 80)}"),
        (8, passage),
        (9, None),
        (10, ""),
        (11, long_text),
        (11, long_text),
        (None, generate_text(6, 30)),
    ]
    docs = add_colliding_columns(
        table(
            spark,
            SCHEMA,
            [(*row, None, None, row[1] and len(row[1]) or 0) for row in rows],
        )
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_table(stage(spark, docs, medium_dir))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 11],
        [None, 3, 4, 5, 6, 7, 8, 10, 11],
        [None, 3, 4, 6, 7, 8, 10, 11],
        [None, 3, 4, 6, 7, 10, 11],
    ]
    expected_text = f"start {generate_text(4, 80)}"
    assert collect_sorted_tuples(docs.filter("doc_id = 7"), "text", "n_chars") == [
        (expected_text, len(expected_text))
    ]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, medium_dir)
    assert [
        doc_id
        for (doc_id,) in collect_sorted_tuples(packed.filter("piece = 0"), "doc_id")
    ] == doc_ids_by_stage[-1]


@pytest.mark.parametrize("n_rows", [0, 200])
def test_end_to_end_run_packs_most_input_documents(spark, small_dir, tmp_path, n_rows):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}").slice(0, n_rows), tmp_path / name
        )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.columns == PIECE_COLUMNS
    assert 0.6 * n_rows <= packed.filter("piece = 0").count() <= 0.95 * n_rows


def test_built_corpus_tokens_match_retained_documents(spark, small_dir, tmp_path):
    stage_results = corpus_pipeline.build_corpus(spark, small_dir, str(tmp_path))
    pieces = []
    for sequence in stage_results["sequences"].rows.collect():
        token_ids = np.frombuffer(sequence.tokens, "<u4").tolist()
        assert len(token_ids) == sum(piece.length for piece in sequence.pieces) <= 4096
        pieces += [
            (
                piece.doc_id,
                piece.piece,
                token_ids[piece.offset : piece.offset + piece.length],
            )
            for piece in sequence.pieces
        ]
    tokens_by_doc = {}
    for doc_id, _, token_ids in sorted(pieces):
        tokens_by_doc.setdefault(doc_id, []).extend(token_ids)

    tokenizer = queries.load_tokenizer(queries.WORD_TOKENIZER)
    assert len(tokens_by_doc) > 100
    assert tokens_by_doc == {
        doc.doc_id: [
            *tokenizer.encode(doc.text, add_special_tokens=False).ids,
            queries.EOS_TOKEN_ID,
        ]
        for doc in stage_results["substring_dedup"].rows.collect()
    }
    assert all(
        stage.reused
        for stage in corpus_pipeline.build_corpus(
            spark, small_dir, str(tmp_path)
        ).values()
    )
