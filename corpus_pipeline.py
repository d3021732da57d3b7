"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --py-files staycast.zip corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

Each stage consumes the previous stage's output, and all but the last preserve the input columns. Stage outputs are
materialized as Parquet, so losing an executor recomputes at most part of one stage. :func:`run` writes the packing plan
to the cluster's shared directory. :func:`build_corpus`, used by the CLI, persists every stage and the token sequences.

In every stage, null text is treated as empty, rows with null or duplicate ids are processed normally, text is never
truncated, extra columns have no effect regardless of their names, and empty input produces empty output.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm import exact_dedup, jaccard, repeats, toxicity
from staycast.llm.queries import (
    pack_documents,
    read_table,
    table_path,
    read_training_labels,
    training_sequences,
)
from staycast.llm.runs import StageResult, run_stages
from staycast.session import build_session
from staycast.sources import files
from staycast.sources.scratch import stage_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of any length that contain a toxic passage, using a model trained on the labels in ``sf_dir``."""
    model = toxicity.fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Empty texts are duplicates of each other."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen lines and passages, and drop documents that contain nothing else.

    If present, ``n_chars`` is assumed to be the text length and is recomputed.
    """
    deduped_df = repeats.drop_duplicate_content(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. An empty text becomes a single-token chunk."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def build_corpus(
    spark: SparkSession, sf_dir: str, output_dir: str, tokenizer_dir: str | None = None
) -> dict[str, StageResult]:
    """Write each stage's documents to ``output_dir``, followed by the ``sequences`` with their token ids.

    A rerun with the same directories skips completed stages, unless an input table has changed.
    """
    stages = [
        (name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES[:-1]
    ]
    stages.append(
        ("sequences", partial(training_sequences, tokenizer_dir=tokenizer_dir))
    )
    source_signature = " ".join(
        files.signature(spark, table_path(sf_dir, name))
        for name in ("documents", "labels")
    )
    return run_stages(
        read_table(spark, sf_dir, "documents"), stages, output_dir, source_signature
    )


def main() -> None:
    """Build a corpus from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a folder's documents."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="a folder for the kept documents and the sequences; a stopped run goes on there",
    )
    parser.add_argument(
        "--tokenizers", help="the folder of tokenizer files, if it is not TOKENIZER_DIR"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staycast").setLevel(logging.INFO)
    build_corpus(build_session(), args.tables, args.output, args.tokenizers)


if __name__ == "__main__":
    main()
