"""Document key and join helpers, so that per-document results can be shuffled without the document text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.operators.joins import fits_broadcast, join_skewed
from staycast.operators.ordering import sorted_ranks
from staycast.sources.scratch import stage_table


def nest_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("row"))


def with_unique_key(docs: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct and add a unique, sortable ``key``.

    The key is ``doc_id`` unless some ids are null or duplicated. In that case rows are numbered, which requires a sort.
    """
    nested = nest_columns(docs)
    n_rows, n_distinct_ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if n_rows == n_distinct_ids:
        return nested.withColumn("key", F.col("row.doc_id").cast("long"))
    sort_key = F.struct(
        F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.xxhash64(F.to_json("row"))
    )
    ranked = sorted_ranks(nested.withColumn("place", sort_key), [], ["place"])
    return stage_table(ranked.select("row", F.col("rank").alias("key")))


def select_keyed_texts(corpus: DataFrame) -> DataFrame:
    """Select ``key`` and ``text`` from the output of :func:`with_unique_key`."""
    return corpus.select("key", F.col("row.text").alias("text"))


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join a staged lookup table, using a broadcast join if it is small enough and a skew-aware join otherwise."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    return join_skewed(df, lookup, on, how)
