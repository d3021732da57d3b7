"""Convert email-style discussions to chats by inferring the reply structure from quotes, then stripping the quotes.

Quoted passages are hashed and joined to the latest earlier message that contains them unquoted. The resulting reply
tree is ordered depth-first. No step collects a whole conversation, so processing stays distributed at any length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.expressions import let, index_range
from staycast.operators.joins import join_skewed
from staycast.operators.ordering import with_preceding_max, sorted_ranks
from staycast.sources.scratch import stage_table, stage_with_cleanup

MAX_MESSAGES_PER_CHAT = 256
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
_ATTRIBUTION_PATTERN = r"\b(wrote|writes|said):$"
_NUMBERS_PER_TASK = 4096


def _parse_lines(text: Column) -> Column:
    """Parse each line into its ``raw`` text, quote ``depth`` and ``body`` (lowercased, with whitespace collapsed).

    Lines in fenced code blocks are never quotes. An attribution such as "Ann wrote:" is treated as part of the deeper
    quote that follows it, with an empty body, as is a blank line between the two.
    """

    def parse_line(line: Column, in_code: Column) -> Column:
        prefix = F.when(in_code, "").otherwise(
            F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        )
        body = F.trim(
            F.regexp_replace(
                F.lower(F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "")), r"\s+", " "
            )
        )
        return F.struct(
            line.alias("raw"),
            F.regexp_count(prefix, F.lit(">")).alias("depth"),
            body.alias("body"),
        )

    def with_attributions(lines: Column) -> Column:
        def is_attribution(i: Column) -> Column:
            line = F.get(lines, i)
            next_line = F.get(lines, i + F.when(is_blank(i + 1), 2).otherwise(1))
            return (next_line["depth"] > line["depth"]) & line["body"].rlike(
                _ATTRIBUTION_PATTERN
            )

        def is_blank(i: Column) -> Column:
            return F.get(lines, i)["body"] == ""

        def mark_attribution(line: Column, i: Column) -> Column:
            as_quoted = line.withField("depth", line["depth"] + 1).withField(
                "body", F.lit("")
            )
            return F.when(
                is_attribution(i - is_blank(i).cast("int")), as_quoted
            ).otherwise(line)

        return F.transform(lines, mark_attribution)

    segments = F.split(
        F.concat(F.lit("\n"), F.coalesce(text, F.lit(""))), r"\r?\n(?=```)"
    )
    parsed = F.transform(
        segments,
        lambda segment, i: F.transform(
            F.split(segment, r"\r?\n"), lambda line: parse_line(line, i % 2 == 1)
        ),
    )
    return let(F.flatten(parsed), with_attributions)


def _group_consecutive_lines(lines: Column, kind: Callable[[Column], Column]) -> Column:
    """Group consecutive lines that have the same ``kind``."""

    def find_boundaries(offset: int) -> Column:
        def is_boundary(i: Column) -> Column:
            neighbour = F.get(lines, i + offset)
            return neighbour.isNull() | (kind(neighbour) != kind(F.get(lines, i)))

        return F.filter(index_range(F.size(lines)), is_boundary)

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.slice(lines, first + 1, last - first + 1),
    )


def _extract_passages(lines: Column, block: Column) -> Column:
    """Return the ``block``, ``depth``, ``digest`` and ``size`` of each line and each unwrapped paragraph."""

    def build_passage(depth: Column, body: Column) -> Column:
        fields = {
            "block": block,
            "depth": depth,
            "digest": F.xxhash64(body),
            "size": F.length(body),
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def build_paragraph(run: Column) -> Column:
        return build_passage(run[0]["depth"], F.trim(F.array_join(run["body"], " ")))

    line_passages = F.transform(
        lines, lambda line: build_passage(line["depth"], line["body"])
    )
    runs = _group_consecutive_lines(
        lines, lambda line: F.when(line["body"] != "", line["depth"]).otherwise(-1)
    )
    return F.filter(
        F.array_union(line_passages, F.transform(runs, build_paragraph)),
        lambda passage: passage["size"] > 0,
    )


def _parse_blocks(blocks: Column) -> Column:
    """Return the texts, maximum quote depth and passages of a message's alternating quoted and unquoted blocks."""
    return F.struct(
        F.transform(blocks, lambda lines: F.array_join(lines["raw"], "\n")).alias(
            "blocks"
        ),
        F.array_max(F.flatten(blocks)["depth"]).alias("quote_depth"),
        F.flatten(F.transform(blocks, _extract_passages)).alias("passages"),
    )


def _find_quote_sources(passages: DataFrame) -> DataFrame:
    """Return the quotes that appear unquoted earlier in the conversation, with the latest such message as ``source``."""
    passage_keys = ["conversation", "digest"]
    quotes = passages.filter("depth > 0")
    occurrences = join_skewed(
        passages, quotes.select(*passage_keys).distinct(), passage_keys, "left_semi"
    )
    occurrences = stage_table(
        occurrences.groupBy(*passage_keys, "number").agg(
            F.expr("max(IF(depth = 0, number, NULL)) AS writer")
        )
    )
    with_sources = with_preceding_max(
        occurrences,
        passage_keys,
        "number",
        F.expr(f"number div {_NUMBERS_PER_TASK}"),
        "writer",
    )
    sources = with_sources.select(
        *passage_keys, "number", F.col("earlier_writer").alias("source")
    ).dropna(subset="source")
    return stage_table(quotes.join(sources, [*passage_keys, "number"]))


def _infer_parents(quotes: DataFrame) -> DataFrame:
    """Infer each message's ``parent`` from quotes, where possible.

    A message's parent is the one it quotes most at its outermost quote level. The source at each level is in turn taken
    to reply to the source at the next, which is the fallback when a message's own quotes give it no parent.
    """
    sources = quotes.groupBy("conversation", "number", "depth", "source").agg(
        F.sum("size").alias("size")
    )
    levels = sources.groupBy("conversation", "number", "depth").agg(
        F.max(F.struct("size", "source")).alias("best")
    )
    outer_source = F.lag("best.source").over(
        Window.partitionBy("conversation", "number").orderBy("depth")
    )
    candidates = levels.select(
        "conversation",
        F.coalesce(outer_source, "number").alias("number"),
        outer_source.isNull().alias("first_hand"),
        "best.*",
    )
    best_source = F.max(F.struct("first_hand", "size", "source"))["source"]
    return (
        candidates.filter("source < number")
        .groupBy("conversation", "number")
        .agg(best_source.alias("parent"))
    )


def _strip_matched_quotes() -> Column:
    """Concatenate a message's ``blocks`` into ``content``, excluding the matched quote blocks listed in ``traced``."""
    retained_indices = F.array_except(
        index_range(F.size("blocks")), F.coalesce("traced", F.array())
    )
    return F.btrim(
        F.array_join(F.transform(retained_indices, lambda i: F.get("blocks", i)), "\n"),
        F.lit("\n"),
    ).alias("content")


def _linked_list_prefix_sums(steps: DataFrame) -> DataFrame:
    """Compute the prefix sum of weights (``total``) at each ``step`` of the linked lists, using pointer doubling."""
    steps = stage_table(steps)
    while (pending := steps.filter("previous IS NOT NULL")).count():
        predecessors = steps.toDF("conversation", "previous", "further", "gained")
        jumped = pending.join(predecessors, ["conversation", "previous"])
        jumped = jumped.select(
            "conversation", "step", "further", F.expr("total + gained")
        )
        steps = stage_table(steps.filter("previous IS NULL").union(jumped))
    return steps


def _chain_offsets(chains: DataFrame) -> DataFrame:
    """Count the messages ``before`` each chain in depth-first order.

    Each chain is visited in full before its branches, starting with the branches of its last messages. The Euler tour
    of this tree reaches step ``(chain, k)`` after completing ``k`` of the chain's branches.
    """
    chain_keys = ["conversation", "chain"]
    branches = chains.filter("trunk IS NOT NULL").withColumn("height", -F.col("parent"))
    branches = sorted_ranks(branches, ["conversation", "trunk"], ["height", "chain"])
    branch_counts = chains.groupBy("conversation", F.col("trunk").alias("chain")).agg(
        F.count("*").alias("n_branches")
    )
    branches = branches.join(branch_counts, chain_keys, "left").fillna(
        {"n_branches": 0}
    )

    def build_step(step: str, previous: str, weight: str) -> Column:
        return F.expr(
            f"named_struct('step', {step}, 'previous', {previous}, 'total', bigint({weight}))"
        )

    entry_step = build_step("array(chain, 0)", "array(trunk, rank - 1)", "size")
    exit_step = build_step("array(trunk, rank)", "array(chain, n_branches)", "0")
    root_step = build_step("array(chain, 0)", "cast(NULL AS array<long>)", "size")
    steps = branches.select("conversation", F.inline(F.array(entry_step, exit_step)))
    steps = steps.union(
        chains.filter("trunk IS NULL").select(
            "conversation", F.inline(F.array(root_step))
        )
    )
    entries = (
        _linked_list_prefix_sums(steps)
        .filter("step[1] = 0")
        .select("conversation", F.col("step")[0].alias("chain"), "total")
    )
    return entries.join(chains, chain_keys).select(
        *chain_keys, F.expr("total - size").alias("before")
    )


def _with_reply_position(replies: DataFrame) -> DataFrame:
    """Add each message's depth-first ``position``. A run of replies to the preceding message is treated as one chain."""
    chain_start = F.when(
        ~F.col("parent").eqNullSafe(F.col("number") - 1), F.col("number")
    )
    bucket = F.expr(f"number div {_NUMBERS_PER_TASK}")
    members = with_preceding_max(
        replies.withColumn("opens", chain_start),
        ["conversation"],
        "number",
        bucket,
        "opens",
    )
    members = stage_table(
        members.select(
            *replies.columns, F.coalesce("opens", "earlier_opens").alias("chain")
        )
    )
    if not members.filter("chain > 1").count():
        return members.withColumn("position", F.col("number") - 1)

    chains = members.groupBy("conversation", "chain").agg(
        F.count("*").alias("size"),
        F.max(F.when(F.col("number") == F.col("chain"), F.col("parent"))).alias(
            "parent"
        ),
    )
    parent_chains = members.select(
        "conversation", F.col("number").alias("parent"), F.col("chain").alias("trunk")
    )
    offsets = _chain_offsets(
        stage_table(
            join_skewed(chains, parent_chains, ["conversation", "parent"], "left")
        )
    )
    with_offsets = join_skewed(members, offsets, ["conversation", "chain"])
    return with_offsets.withColumn("position", F.expr("before + number - chain"))


def thread_messages(messages: DataFrame) -> DataFrame:
    """Thread messages with ``conv_id``, ``turn``, ``role`` and ``text`` columns, where quoted lines start with ``>``.

    Returns one row per message with the first three columns, plus: ``content``, the text with quotes stripped;
    ``quote_depth``; ``position``, the zero-based index in depth-first order; ``reply_to``, the position of the parent
    message; and ``linked_by_quote``, which is false if the parent just defaults to the previous message.

    A quoted line or paragraph of any length is matched to the latest earlier message that contains it unquoted, and the
    message with the most quoted characters becomes the parent. A block of ``>`` lines with no match, such as a poem or
    a console session, is treated as original text: it is kept and creates no link.

    Null text is treated as empty, and messages with a null ``conv_id`` form one conversation. Null turns sort last,
    ties are broken by role and text, and duplicate rows each get a position. Other columns are dropped. Empty input
    gives empty output.
    """

    def compute() -> DataFrame:
        sort_key = F.struct(
            F.isnull("turn").alias("last"),
            "turn",
            "role",
            F.xxhash64("text").alias("text"),
        )
        blocks = let(
            _parse_lines(F.col("text")),
            lambda lines: _group_consecutive_lines(
                lines, lambda line: line["depth"] > 0
            ),
        )
        # Stage the table so that row ids stay stable if an executor is lost. The texts are joined back only at the end.
        parsed = stage_table(
            messages.select(
                F.monotonically_increasing_id().alias("row"),
                F.to_json(F.struct("conv_id")).alias("conversation"),
                sort_key.alias("order"),
                "conv_id",
                F.inline(F.transform(F.array(blocks), _parse_blocks)),
            )
        )
        ranked = sorted_ranks(parsed.drop("blocks"), ["conversation"], ["order", "row"])
        numbered = stage_table(ranked.withColumnRenamed("rank", "number").drop("order"))
        message_keys = ["conversation", "number"]

        quotes = _find_quote_sources(
            numbered.select(*message_keys, "row", F.inline("passages"))
        )
        parent = F.coalesce("parent", F.nullif(F.col("number") - 1, F.lit(0)))
        replies = numbered.select(*message_keys, "row").join(
            _infer_parents(quotes), message_keys, "left"
        )
        replies = replies.withColumns(
            {"linked_by_quote": F.isnotnull("parent"), "parent": parent}
        )
        positioned = _with_reply_position(stage_table(replies))
        parent_positions = positioned.select(
            "conversation",
            F.col("number").alias("parent"),
            F.col("position").alias("reply_to"),
        )
        matched_blocks = quotes.groupBy("row").agg(
            F.collect_set("block").alias("traced")
        )
        thread_metadata = join_skewed(
            positioned, parent_positions, ["conversation", "parent"], "left"
        ).join(matched_blocks, "row", "left")
        return parsed.join(thread_metadata, "row").select(
            "conv_id",
            "order.turn",
            "order.role",
            "position",
            "reply_to",
            "linked_by_quote",
            "quote_depth",
            _strip_matched_quotes(),
        )

    return stage_with_cleanup(messages.sparkSession, compute)


def format_chats(
    threaded: DataFrame,
    template: str = CHAT_TEMPLATE,
    max_messages: int | None = MAX_MESSAGES_PER_CHAT,
) -> DataFrame:
    """Aggregate the output of :func:`thread_messages` into chats: ``conv_id``, ``part``, ``messages`` and ``text``.

    Conversations longer than ``max_messages`` are split into parts to bound the row size; None disables splitting.
    Positions continue across parts, so ``reply_to`` may refer to an earlier part. ``template`` is formatted with each
    message's role ("unknown" if null) and content. Messages without content appear in ``messages`` but not in ``text``.
    Duplicate rows are preserved, and empty input gives empty output.
    """
    message = F.struct(
        "position", "turn", "role", "reply_to", "linked_by_quote", "content"
    )
    part = F.expr(f"position div {max_messages}" if max_messages else "0L").alias(
        "part"
    )
    chats = threaded.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(message)).alias("messages")
    )
    non_empty = F.filter("messages", lambda msg: msg["content"] != "")
    default_role = F.lit("unknown")
    turns = F.transform(
        non_empty,
        lambda msg: F.format_string(
            template, F.nvl(msg["role"], default_role), msg["content"]
        ),
    )
    return chats.withColumn("text", F.array_join(turns, ""))
