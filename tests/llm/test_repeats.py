"""Test that duplicate span removal matches a sequential reference scan of the documents."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from staycast.llm import parcels, queries, repeats
from staycast.llm.repeats import SpanDedupConfig
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import collect_sorted_tuples


def get_retained_words(texts: list[str], config: SpanDedupConfig) -> list[list[bytes]]:
    def split_blocks(text: str) -> list[tuple[bytes, ...]]:
        parts = re.split(rb"\n\s*\n" if config.paragraphs else b"\n", text.encode())
        return [tuple(part.lower().split()) for part in parts]

    occurrences = Counter(block for text in texts for block in split_blocks(text))
    seen, retained_words = set(), []
    for text in texts:
        words, spans, start = text.encode().split(), [], 0
        for block in split_blocks(text):
            n_words = len(block)
            is_candidate = (
                n_words >= config.min_words
                or occurrences[block] >= config.min_occurrences
            )
            if is_candidate and any(map(str.isalnum, b"".join(block).decode())):
                spans.append(("block", start, start + n_words))
            start += n_words
        if width := config.passage_words:
            spans += [("passage", i, i + width) for i in range(len(words) - width + 1)]
        removed_indices = set()
        for kind, start, end in spans:
            span_key = (kind, b" ".join(words[start:end]).lower())
            if span_key in seen:
                removed_indices.update(range(start, end))
            seen.add(span_key)
        retained_words.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return retained_words


def assert_removal_matches_reference(
    result, texts: list[str], config: SpanDedupConfig
) -> None:
    rows = result.select("doc_id", "text", "removed").orderBy("doc_id").collect()
    assert [row.text.encode().split() for row in rows] == get_retained_words(
        texts, config
    )
    assert any(row.removed for row in rows)
    for row, text in zip(rows, texts, strict=True):
        for span in reversed(row.removed):
            text = text[: span.start] + text[span.end :]
        assert text == row.text


@pytest.mark.parametrize(
    "units",
    [
        SpanDedupConfig(False, 3, 7),
        SpanDedupConfig(True, 2, None),
        SpanDedupConfig(False, 1, None),
    ],
)
def test_random_texts_with_small_vocabulary_match_reference(spark, monkeypatch, units):
    # Lower the limits so this small corpus exercises the large-corpus code paths.
    monkeypatch.setattr(parcels, "RECORDS_PER_LOAD", 50)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
    rng = random.Random(0)
    separators = [" "] * 8 + ["\n", "\n\n", " \r\n", "\t"]
    texts = [
        "".join(
            rng.choice(separators) + rng.choice("aAé漢—")
            for _ in range(rng.randrange(40))
        )
        + rng.choice(["", "\n"])
        for _ in range(150)
    ]
    assert_removal_matches_reference(
        repeats.remove_duplicate_spans(
            documents(spark, enumerate(texts)).repartition(5), units
        ),
        texts,
        units,
    )


def test_deduplicated_texts_query_matches_reference(spark, medium_dir):
    texts = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert_removal_matches_reference(
        queries.deduplicated_texts(spark, medium_dir), texts, SpanDedupConfig()
    )


def test_removes_duplicate_lines_and_passages_but_keeps_short_lines(spark):
    line = generate_text(1, 20)
    passage = generate_text(2, 50)
    rows = [
        (1, f"Yes.\n{line}\nso {passage} there"),
        (2, f"Yes.\nfirst\n  {line.replace('a', 'A').replace(' ', '  ')}\n\nlast"),
        (3, f"before {passage} after\n{line} differs"),
        (4, passage.rpartition(" ")[0]),
    ]
    assert collect_sorted_tuples(
        repeats.remove_duplicate_spans(documents(spark, rows)), "doc_id", "text"
    ) == [
        rows[0],
        (2, "Yes.\nfirst\n\nlast"),
        (3, f"before after\n{line} differs"),
        rows[3],
    ]


def test_deduplicates_frequent_short_lines_and_preserves_clean_documents(spark):
    lines = ["Advertisement", "All rights reserved.", generate_text(100, 9)]
    boilerplate_rows = [
        (n, f"{generate_text(n, 12)}\n{lines[n % 3]}") for n in range(30)
    ]
    clean_rows = [
        (n, f"{generate_text(n, 12)}\n{generate_text(n + 100, 3)}\n")
        for n in range(30, 40)
    ]
    result = repeats.remove_duplicate_spans(
        documents(spark, boilerplate_rows + clean_rows).repartition(5)
    )
    assert (
        collect_sorted_tuples(result, "doc_id", "text")
        == boilerplate_rows[:3]
        + [(n, generate_text(n, 12)) for n in range(3, 30)]
        + clean_rows
    )


def test_short_lines_are_counted_across_partitions(spark):
    five_words = generate_text(0, 5)
    texts = [
        f"Menu\nShare\nYes.\n{five_words}",
        "Share\nYes.",
        "Share\nYes.",
        "Share\nYes.",
        f"Share\n{five_words}",
        "Menu\n" * 9,
    ]
    result = repeats.remove_duplicate_spans(
        documents(spark, enumerate(texts)).repartitionByRange(6, "doc_id")
    )
    assert collect_sorted_tuples(result, "doc_id", "text") == list(
        enumerate([texts[0], "Yes.", "Yes.", "Yes.", "", ""])
    )


def test_preserves_code_braces_and_reports_removed_span_kinds(spark):
    code_rows = [
        (n, f"int f{n}(void)\n{{\n    return {n};\n}}\n/* - - - - - */")
        for n in range(6)
    ]
    line = generate_text(1, 9)
    passage = generate_text(2, 60)
    page_rows = [
        (10 + n, f"Menu\nown{n}\n{line}\nfrom{n} {passage} to{n}") for n in range(5)
    ]
    result = repeats.remove_duplicate_spans(documents(spark, code_rows + page_rows))
    assert (
        collect_sorted_tuples(result.filter("doc_id < 10"), "doc_id", "text")
        == code_rows
    )
    assert (
        collect_sorted_tuples(result.filter("doc_id > 10"), "removed.kind")
        == [(["short_line", "line", "passage"],)] * 4
    )


def test_deduplicates_text_in_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    duplicate_text = generate_text(2, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, long_text),
        (5, f"{long_text} more"),
        (6, duplicate_text),
        (6, duplicate_text),
        (None, duplicate_text),
    ]
    docs = add_colliding_columns(documents(spark, rows), "runs", "removed")
    assert collect_sorted_tuples(
        repeats.remove_duplicate_spans(docs), "doc_id", "text"
    ) == [
        (None, ""),
        (1, None),
        (2, ""),
        (3, " "),
        (4, long_text),
        (5, "more"),
        (6, ""),
        (6, duplicate_text),
    ]
    deduplicated = repeats.drop_duplicate_content(docs)
    assert collect_sorted_tuples(deduplicated, "doc_id", "removed") == [
        (n, "mine") for n in range(1, 7)
    ]
    assert_colliding_columns_preserved(deduplicated)


def test_empty_table_has_no_duplicate_spans(spark):
    assert repeats.remove_duplicate_spans(documents(spark, [])).collect() == []
