"""Exact deduplication with a Bloom prefilter, using only Spark SQL functions.

The first pass counts the documents that hash to each Bloom filter cell and keeps the cells hit more than once. In the
second pass, a document with any cell outside that set is guaranteed to be unique and skips the shuffle. Only the
remaining candidates are shuffled and compared by SHA-256.

The counts are held in a multi-layer table that grows with the corpus. Only cells hit more than once are broadcast,
with the layers merged into a single filter of bounded size. Beyond roughly a hundred million *duplicated* texts, the
filter saturates and more false positives reach the shuffle, but the result is unchanged.
"""

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.documents import nest_columns
from staycast.operators.joins import join_skewed
from staycast.sources.scratch import stage_table

MAX_FILTER_BYTES = 256 * 2**20

_CELLS_PER_DOCUMENT = 16
_COUNTED_LAYERS = 16
_PROBES = 3
# All probes for a document fall in the same block, which is stored as a single Spark bitmap.
_BLOCK_BYTES = 4096
_BLOCK_CELLS = 8 * _BLOCK_BYTES


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the text after lowercasing ASCII letters. Null is treated as an empty string."""
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.length(text) == F.octet_length(text)
    ascii_lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(F.when(is_ascii, F.lower(text)).otherwise(ascii_lowered), 256)


class DuplicateBloomFilter:
    """A Bloom filter containing every duplicated value in the ``digest`` column of a staged table."""

    def __init__(self, digests: DataFrame, max_bytes: int = MAX_FILTER_BYTES):
        target_blocks = max(
            1, math.ceil(digests.count() * _CELLS_PER_DOCUMENT / _BLOCK_CELLS)
        )
        n_blocks = max(1, min(target_blocks, max_bytes // _BLOCK_BYTES))
        n_layers = math.ceil(_COUNTED_LAYERS * target_blocks / n_blocks)
        # Make the join key non-nullable, or Spark adds a null check that evaluates the digest a second time.
        self._block = F.coalesce(
            F.pmod(F.xxhash64("digest"), F.lit(n_blocks)), F.lit(0)
        )
        self._cells = [
            F.xxhash64("digest", F.lit(probe)).bitwiseAND(_BLOCK_CELLS - 1)
            for probe in range(_PROBES)
        ]
        layer = F.pmod(F.xxhash64("digest", F.lit(_PROBES)), F.lit(n_layers)).alias(
            "layer"
        )
        hits = digests.select(
            layer,
            self._block.alias("block"),
            F.explode(F.array(self._cells)).alias("cell"),
        )
        repeated_cells = (
            hits.groupBy("layer", "block", "cell").count().filter("count > 1")
        )
        self._bitmaps = stage_table(
            repeated_cells.groupBy("block").agg(
                F.bitmap_construct_agg("cell").alias("bitmap")
            )
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by ``digest`` into those guaranteed to be unique and candidate duplicates."""
        is_candidate = F.col("bitmap").isNotNull()
        for cell in self._cells:
            byte = F.substring("bitmap", (F.shiftright(cell, 3) + 1).cast("int"), 1)
            is_candidate &= (
                F.getbit(
                    F.conv(F.hex(byte), 16, 10).cast("int"),
                    cell.bitwiseAND(7).cast("int"),
                )
                == 1
            )
        probed = df.withColumn("block", self._block).join(
            F.broadcast(self._bitmaps), "block", "left"
        )
        return probed.filter(~is_candidate).select(*df.columns), probed.filter(
            is_candidate
        ).select(*df.columns)


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Documents are duplicates if their full texts match, ignoring ASCII case; null and empty texts form one group.
    Exactly one row per group is kept, even among identical rows: the one with the largest id, with null sorting lowest.
    Other columns are dropped, and empty input produces empty output.
    """
    # Staging keeps row numbers stable after executor loss. They only break ties between rows with the same id and text.
    id_cols = ["doc_id", F.monotonically_increasing_id().alias("number")]
    digests = stage_table(
        docs.select(*id_cols, text_digest(F.col("text")).alias("digest"))
    )
    unique, candidates = DuplicateBloomFilter(digests, max_filter_bytes).split(digests)

    row_id = F.struct("doc_id", "number")
    groups = candidates.groupBy("digest").agg(
        F.max(row_id).alias("keeper"), F.count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keeper": row_id, "group_size": F.lit(1).cast("long")}
    )
    return singletons.unionByName(join_skewed(candidates, groups, "digest")).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keeper.number") == F.col("number")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their original columns.

    Only the texts of candidate duplicates are shuffled, and each task sends just one row per group.
    """
    hashed = nest_columns(docs).withColumn("digest", text_digest(F.col("row.text")))
    unique, candidates = DuplicateBloomFilter(
        stage_table(hashed.select("digest")), max_filter_bytes
    ).split(hashed)
    dedup_window = Window.partitionBy("digest").orderBy(
        F.desc("row.doc_id"), F.xxhash64(F.to_json("row"))
    )
    deduplicated = candidates.withColumn(
        "place", F.row_number().over(dedup_window)
    ).filter("place = 1")
    return unique.select("row").union(deduplicated.select("row")).select("row.*")
