"""Test message threading. All messages are synthetic."""

import random
from collections import Counter
from itertools import groupby

from staycast.llm import queries, threads
from tests.llm.corpus import generate_text, add_colliding_columns
from tests.support import table, collect_sorted_tuples

SCHEMA = "conv_id long, turn long, role string, text string"


def quote_text(text: str) -> str:
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_quotes_determine_reply_order_and_are_stripped(spark):
    texts = [
        "How do I bake bread\nwithout any yeast?",
        "On Monday, Ann wrote:\n> how do I BAKE\n> bread without   any yeast?\n\nUse baking soda instead.",
        "> without any yeast?\r\nTry a sourdough starter.",
        "Does the soda taste odd?",
        "> Ann wrote:\n> > Use baking soda instead.\n> Does the soda taste odd?\nNo.\n```\n>>> bake()\n```",
        "> Nobody here ever said this.\nThanks, all!",
    ]
    result = threads.thread_messages(
        table(
            spark, SCHEMA, [(1, turn, "user", text) for turn, text in enumerate(texts)]
        )
    )
    assert collect_sorted_tuples(
        result,
        "position",
        "turn",
        "reply_to",
        "linked_by_quote",
        "quote_depth",
        "content",
    ) == [
        (0, 0, None, False, 0, texts[0]),
        (1, 1, 0, True, 1, "Use baking soda instead."),
        (2, 3, 1, True, 0, texts[3]),
        (3, 4, 2, True, 2, "No.\n```\n>>> bake()\n```"),
        (4, 5, 3, False, 1, texts[5]),
        (5, 2, 0, True, 1, "Try a sourdough starter."),
    ]


def build_reference_thread(texts: list[str]) -> list[tuple[int, int | None, str]]:
    """Return (turn, parent turn, content) for each message, in depth-first reply order."""
    last_turn_by_passage, parent_candidates, contents = {}, [[] for _ in texts], []
    for turn, text in enumerate(texts):
        lines = [
            (raw.removesuffix(raw.lstrip("> ")).count(">"), raw.lstrip("> "), raw)
            for raw in text.split("\n")
        ]
        match_lengths, unquoted_passages, retained_lines = Counter(), [], []
        for is_quoted, block in groupby(lines, lambda line: line[0] > 0):
            block = list(block)
            paragraphs = groupby(block, lambda line: line[1] and line[0])
            passages = {
                (depth, " ".join(body for _, body, _ in paragraph))
                for depth, paragraph in paragraphs
                if depth != ""
            }
            passages |= {(depth, body) for depth, body, _ in block if body}
            matched_quotes = [
                (depth, body)
                for depth, body in passages
                if is_quoted and body in last_turn_by_passage
            ]
            for depth, body in matched_quotes:
                match_lengths[depth, last_turn_by_passage[body]] += len(body)
            unquoted_passages += [body for _, body in passages if not is_quoted]
            retained_lines += [raw for _, _, raw in block if not matched_quotes]
        quoting_turn = turn
        for level in sorted({depth for depth, _ in match_lengths}):
            length, source_turn = max(
                (length, source_turn)
                for (depth, source_turn), length in match_lengths.items()
                if depth == level
            )
            parent_candidates[quoting_turn] += [
                (quoting_turn == turn, length, source_turn)
            ] * (source_turn < quoting_turn)
            quoting_turn = source_turn
        last_turn_by_passage |= dict.fromkeys(unquoted_passages, turn)
        contents.append("\n".join(retained_lines).strip("\n"))

    parents = [
        None,
        *(
            max(candidates)[2] if candidates else turn - 1
            for turn, candidates in enumerate(parent_candidates)
            if turn
        ),
    ]

    def traverse(turn: int) -> list[tuple]:
        descendants = [
            row
            for child, parent in enumerate(parents)
            if parent == turn
            for row in traverse(child)
        ]
        return [(turn, parents[turn], contents[turn]), *descendants]

    return traverse(0)


def test_threaded_chats_query_matches_reference(spark, tmp_path):
    rng = random.Random(0)
    quote_prefixes = ["", "", "", "> ", "> ", "> > ", ">>> "]
    bodies = [
        "",
        "ok",
        "why so?",
        "ok why so?",
        *[generate_text(n, 1 + n % 4) for n in range(25)],
    ]

    def generate_message() -> str:
        return "\n".join(
            rng.choice(quote_prefixes) + rng.choice(bodies)
            for _ in range(rng.randint(1, 6))
        )

    example_texts = [
        "the same",
        "why so?",
        "the same",
        "> the same\nlatest",
        "> why so?\nshort",
        "mine:\n> a poem\n>= 5",
    ]
    assert [
        (turn, parent)
        for turn, parent, _ in sorted(build_reference_thread(example_texts))[3:]
    ] == [(3, 2), (4, 1), (5, 4)]
    assert build_reference_thread(example_texts)[-1][2] == example_texts[-1]
    conversations = [
        example_texts,
        *[[generate_message() for _ in range(rng.randint(1, 25))] for _ in range(40)],
    ]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    table(spark, SCHEMA, rows).write.parquet(str(tmp_path / "conversations.parquet"))
    chats = queries.threaded_chats(spark, tmp_path).orderBy("conv_id").collect()
    for chat, texts in zip(chats, conversations, strict=True):
        turn_by_position = {message.position: message.turn for message in chat.messages}
        assert [
            (message.turn, turn_by_position.get(message.reply_to), message.content)
            for message in chat.messages
        ] == build_reference_thread(texts)


def test_random_reply_trees_are_ordered_depth_first(spark, monkeypatch):
    monkeypatch.setattr(threads, "_NUMBERS_PER_TASK", 7)
    rng, rows, expected = random.Random(0), [], []
    for conv_id, size in enumerate([1, 2, 9, 120]):
        parents = [
            None,
            *[
                rng.choice([0, turn - 1, rng.randrange(turn)])
                for turn in range(1, size)
            ],
        ]
        for turn, parent in enumerate(parents):
            quote = "" if parent is None else quote_text(generate_text(parent, 8))
            rows.append(
                (conv_id, 10 * turn, "user", f"{quote}\n{generate_text(turn, 8)}")
            )
        order, stack = [], [0]
        while stack:
            order.append(stack.pop())
            stack += [
                turn for turn in reversed(range(size)) if parents[turn] == order[-1]
            ]
        position_by_turn = {turn: position for position, turn in enumerate(order)}
        expected += [
            (
                conv_id,
                position_by_turn[turn],
                10 * turn,
                position_by_turn.get(parents[turn]),
            )
            for turn in order
        ]
    rng.shuffle(rows)
    result = threads.thread_messages(table(spark, SCHEMA, rows))
    assert (
        collect_sorted_tuples(result, "conv_id", "position", "turn", "reply_to")
        == expected
    )


def test_threads_and_formats_edge_case_rows(spark):
    long_text = "\n".join(generate_text(n, 10) for n in range(10_000))
    rows = [
        (None, None, "user", "last"),
        (None, 1, None, "first"),
        (None, 2, "user", None),
        (1, 0, "user", "twice"),
        (1, 0, "user", "twice"),
        (1, 0, "assistant", "tied"),
        (1, 1, "user", ">" * 5000),
        (2, 0, "user", long_text),
        (2, 1, "user", f"{quote_text(long_text)}\nlong"),
    ]
    threaded = threads.thread_messages(
        add_colliding_columns(table(spark, SCHEMA, rows), "position", "conversation")
    )
    assert collect_sorted_tuples(
        threads.format_chats(threaded, "%s: %s;", max_messages=3),
        "conv_id",
        "part",
        "text",
    ) == [
        (None, 0, "unknown: first;user: last;"),
        (1, 0, "assistant: tied;user: twice;user: twice;"),
        (1, 1, f"user: {'>' * 5000};"),
        (2, 0, f"user: {long_text};user: long;"),
    ]
    assert collect_sorted_tuples(
        threads.format_chats(threaded, max_messages=None), "conv_id", "part"
    ) == [(None, 0), (1, 0), (2, 0)]


def test_empty_table_has_no_chats(spark):
    assert (
        threads.format_chats(
            threads.thread_messages(table(spark, SCHEMA, []))
        ).collect()
        == []
    )


def test_conversations_without_quotes_preserve_turn_order(spark, small_dir):
    expected = {}
    for conv_id, _, role, text in collect_sorted_tuples(
        queries.read_table(spark, small_dir, "conversations")
    ):
        expected[conv_id] = expected.get(conv_id, "") + threads.CHAT_TEMPLATE % (
            role,
            text,
        )
    assert (
        dict(
            queries.threaded_chats(spark, small_dir).select("conv_id", "text").collect()
        )
        == expected
    )
