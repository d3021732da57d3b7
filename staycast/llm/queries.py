"""Queries that run each operator with standard settings on a dataset's full tables. Long outputs are reported as digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staycast.llm import (
    alignment,
    byte_bpe,
    exact_dedup,
    host_rules,
    jaccard,
    minhash,
    packing,
    quality,
    repeats,
    threads,
    toxicity,
    whitening,
)
from staycast.llm.pretokens import tokenizer_path
from staycast.llm.token_counts import count_tokens
from staycast.llm.training import is_held_out
from staycast.sources.scratch import stage_table, temporary_results

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1
TOKEN_LIMIT = 512
QUALITY_THRESHOLD = 0.3
MINHASH_SIMILARITY = jaccard.SimilarityConfig(width=4, threshold=0.8)
QUANTIZATION_SCALE = 256
LEADING_COMPONENTS = 4


def table_path(sf_dir: str, name: str) -> str:
    """Return the path of a Parquet table in ``sf_dir``."""
    return f"{str(sf_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``sf_dir``."""
    return spark.read.parquet(table_path(sf_dir, name))


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% holdout set."""
    return read_table(spark, sf_dir, "labels").filter(~is_held_out())


def load_tokenizer(name: str, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load a tokenizer from its JSON file."""
    return Tokenizer.from_file(str(tokenizer_path(name, tokenizer_dir)))


def _select_predictions(
    scored: DataFrame, score_col: str, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col(score_col) >= threshold).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        predicted.alias("predicted"),
        *extra_cols,
    )


def byte_bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids, decoded bytes and offsets."""
    tokenizer = byte_bpe.tokenizer_from_ranks(tokenizer_path(BYTE_RANKS, tokenizer_dir))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, tokenizer, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.xxhash64("offsets").alias("offsets_xxhash64"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five-word shingle count, component and edge count at a Jaccard threshold of 0.75."""
    return jaccard.similarity_groups(
        read_table(spark, sf_dir, "documents"), count_links=True
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a model trained without the holdout labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )
    return _select_predictions(scored, "toxicity", toxicity.THRESHOLD, "toxic_spans")


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, load_tokenizer(BYTE_TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _split_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return packing.tokenize_and_split(
        docs, load_tokenizer(WORD_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of at most 4,096 token ids, each with a list of its pieces."""
    return packing.assemble_sequences(
        packing.assign_sequences(_split_documents(docs, tokenizer_dir))
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece a position in a 4,096-token sequence, replacing its token ids with a checksum."""
    return packing.assign_sequences(
        _split_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("tokens"))
        .drop("tokens")
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`pack_documents` on the full documents table."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def threaded_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as a chat in reply order, with quoted text removed."""
    return threads.format_chats(
        threads.thread_messages(read_table(spark, sf_dir, "conversations"))
    )


def host_rule_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule metrics, whether its host is rejected, and whether the document is kept."""
    results = host_rules.apply_host_rules(read_table(spark, sf_dir, "documents"))
    host_cols = ["host", "host_failure_rate", "host_rejected"]
    return results.select(*results.drop(*host_cols).columns, *host_cols)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, using a model trained without the holdout labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(
        docs, quality.fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )
    return _select_predictions(scored, "quality_score", QUALITY_THRESHOLD)


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with previously seen lines and passages removed, along with the removed spans."""
    deduplicated = repeats.remove_duplicate_spans(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id", "text", n_removed.alias("n_removed_chars"), "removed"
    )


def minhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's four-word shingle count, component at a Jaccard threshold of 0.8, and whether it is kept."""
    return minhash.find_minhash_duplicates(
        read_table(spark, sf_dir, "documents"), MINHASH_SIMILARITY
    )


def token_alignments(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document, returning token, group and link counts and a digest of the groups."""
    tokenizer = load_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    piece_model = tokenizer_path(PIECE_MODEL, tokenizer_dir).read_bytes()
    count_cols = ["n_a", "n_b", "n_groups"]
    aligned = alignment.align_tokens(
        read_table(spark, sf_dir, "documents"),
        tokenizer,
        piece_model,
        [*count_cols, "links", "notation"],
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("notation", 256)).otherwise("")
    scored = alignment.score_links(
        aligned.withColumn("groups_sha256", digest).drop("notation")
    )
    return scored.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top four whitened components of each finite embedding.

    Embeddings are quantized in steps of 1/256, and the transform is fitted on the distinct quantized vectors.
    ``deviation`` is the exact squared distance from the mean times ``n`` squared, or null if it overflows a long.
    """
    quantized = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * QUANTIZATION_SCALE)
    )
    vectors = read_table(spark, sf_dir, "embeddings").filter(
        whitening.is_finite_vector("embedding")
    )
    vectors = vectors.select("vec_id", quantized.alias("x"))
    with temporary_results(spark):
        distinct_vectors = stage_table(vectors.select("x").distinct())
        model = whitening.fit_whitening(distinct_vectors, "x", LEADING_COMPONENTS)
        error = whitening.identity_error(distinct_vectors, model, "x")
        entries = distinct_vectors.filter(F.size("x") == len(model.mean)).select(
            F.posexplode("x")
        )
        sums = [
            total
            for _, total in sorted(
                entries.groupBy("pos").agg(F.try_sum("col")).collect()
            )
        ]

    n = F.lit(model.n).cast("long")
    totals = F.lit(sums).cast("array<long>")
    scaled_diffs = F.zip_with(
        "x",
        totals,
        lambda value, total: F.try_subtract(F.try_multiply(n, value), total),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    whitened = whitening.whiten(vectors.withColumn("deviation", deviation), model, "x")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(error).alias("identity_error"),
    )
