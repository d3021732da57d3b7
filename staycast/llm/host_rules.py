"""Document-level and host-level quality rules, using only Spark SQL functions.

If most of a host's documents fail the rules, its remaining documents are rejected too. Failure rates of small hosts are
noisy, so they are shrunk towards the mean across hosts using an empirical Bayes beta prior.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.documents import join_lookup
from staycast.llm.expressions import let, index_range
from staycast.sources.scratch import stage_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"

_WINDOW_WORDS = 5
# Minimum and maximum weight of the prior, as a pseudo-count of documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for a document's word count and repeated-word percentage, and for a host's smoothed failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_host_failure_rate: float = 0.5


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows (n-grams) that occur more than once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, i - 1)["window"],
                F.get(sorted_entries, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    entries = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words)
    )


def _word_metrics(words: Column) -> Column:
    starts = index_range(F.size(words) - _WINDOW_WORDS + 1)
    windows = F.transform(
        starts,
        lambda start: F.array_join(F.slice(words, start + 1, _WINDOW_WORDS), " "),
    )
    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        let(windows, _count_repeated_words).alias("n_repeat_words"),
    )


def compute_document_metrics(
    docs: DataFrame, host: Column, rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Return each document's ``doc_id``, ``host``, quality metrics and ``base_failed`` flag, without a shuffle.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts those matching :data:`SYMBOL_PATTERN`.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by five-word windows that occur more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    doc_metrics = docs.select(
        "doc_id",
        host.alias("host"),
        F.inline(
            F.transform(
                F.array(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)),
                _word_metrics,
            )
        ),
        (
            F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, SYMBOL_PATTERN, ""))
        ).alias("n_symbols"),
        let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).alias(
            "n_dup_lines"
        ),
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return doc_metrics.select(
        "doc_id", "host", *[F.col(name).cast("long") for name in metric_cols]
    ).withColumn("base_failed", too_short | too_repetitive)


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean failure rate and weight (in documents) from per-host ``n_documents`` and ``n_failed``.

    Uses the method of moments, attributing any variance beyond sampling noise to the prior. Hosts are weighted
    equally, so a single large host cannot dominate the estimate.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    mean, variance, noise = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_documents"))
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if variance is None or noise == 1 or mean in (0, 1):
        return mean or 0.0, min_weight
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return mean, (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )


def evaluate_hosts(
    doc_metrics: DataFrame, rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Return ``n_documents``, ``n_failed``, the smoothed ``host_failure_rate`` and ``host_rejected`` per ``host``."""
    aggregations = [
        F.count("*").alias("n_documents"),
        F.count_if("base_failed").alias("n_failed"),
    ]
    host_counts = stage_table(
        doc_metrics.filter(F.col("host").isNotNull()).groupBy("host").agg(*aggregations)
    )
    prior_mean, prior_weight = fit_beta_prior(host_counts)
    smoothed_rate = (F.col("n_failed") + prior_mean * prior_weight) / (
        F.col("n_documents") + prior_weight
    )
    return host_counts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def extract_host(source: Column) -> Column:
    """Extract the lowercase domain (without ``www.``) from a URL or plain source name. Return null if it is empty."""
    domain_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?)?(?:www\.)?([^/?#:]*)"
    return F.nullif(
        F.trim(F.regexp_extract(F.lower(source), domain_pattern, 1)), F.lit("")
    )


def apply_host_rules(
    docs: DataFrame,
    source_col: str = "source",
    rules: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return the :func:`compute_document_metrics` columns, host results and ``kept`` (document and host both pass).

    ``source_col`` is the column of URLs or source names. Documents without a host are checked only against the document
    rules. Null or empty texts have no words and fail. Metrics cover the full text, and rows with null or duplicate ids
    are counted. Other columns are dropped, and empty input produces empty output.
    """
    doc_metrics = stage_table(
        compute_document_metrics(docs, extract_host(F.col(source_col)), rules)
    )
    host_results = evaluate_hosts(doc_metrics, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    return join_lookup(doc_metrics, host_results, "host").select(
        *doc_metrics.columns,
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        (~F.col("base_failed") & ~host_rejected).alias("kept"),
    )
