"""What is known about each raw code: its type, its feature, its reach and its values."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.columns import STAY_ID
from staycast.functions.codes import get_code_domain, get_feature_code, get_parent_code
from staycast.functions.disclosure import clamp_count
from staycast.operators.joins import broadcast_if_small, join_skewed, union_all
from staycast.sources.scratch import checkpoint_table

# Sketch sizes: about 1.6% standard error on distinct counts, and 0.1% rank error on quantiles.
_DISTINCT_SKETCH_BITS = 12
_QUANTILE_ACCURACY = 1000


def _filter_coded_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("code").isNotNull())


def _code_stats_aggregates(events: DataFrame) -> list[Column]:
    tallies = [
        F.count("*").alias("n_events"),
        F.bool_or(F.col("numeric_value").isNotNull()).alias("is_numeric"),
    ]
    has_text = (
        F.col("text_value").isNotNull()
        if "text_value" in events.columns
        else F.lit(False)
    )
    return [*tallies, F.bool_or(has_text).alias("is_text")]


def _with_feature(codes: DataFrame) -> DataFrame:
    return codes.withColumn("feature", get_feature_code("code", F.col("is_numeric")))


def _collect_groups_per_stay(cohort: DataFrame, by: str) -> DataFrame:
    """One row per stay with the sorted list of its tasks or sites, so that joining it multiplies no event."""
    return (
        cohort.groupBy(F.xxhash64(STAY_ID), STAY_ID)
        .agg(F.sort_array(F.collect_set(by)).alias(by))
        .select(STAY_ID, by)
    )


def infer_code_types(events: DataFrame) -> DataFrame:
    """One row per code with ``n_events``, ``is_numeric``, ``is_text`` and its ``feature``.

    A code is numeric if any of its events has a number. Works on streams too.
    """
    return _with_feature(
        _filter_coded_events(events)
        .groupBy("code")
        .agg(*_code_stats_aggregates(events))
    )


def _merge_stats_aggregates() -> list[Column]:
    return [
        F.sum("n_events").alias("n_events"),
        *[F.bool_or(flag).alias(flag) for flag in ("is_numeric", "is_text")],
    ]


def _join_stay_groups(events: DataFrame, cohort: DataFrame, by: str) -> DataFrame:
    """The coded events of the cohort's stays, each as a tally of its own with the list of groups that its stay is in.

    If those lists can be broadcast, no event is shuffled. If not, the events stream past a hash table of them, without
    their values. Either way a task holds no event, and nothing for each pair of a stay and a code.
    """
    has_text = (
        F.isnotnull("text_value") if "text_value" in events.columns else F.lit(False)
    )
    flags = [
        F.isnotnull("numeric_value").alias("is_numeric"),
        has_text.alias("is_text"),
    ]
    rows = _filter_coded_events(events).select(STAY_ID, "code", *flags)
    return join_skewed(
        rows, broadcast_if_small(_collect_groups_per_stay(cohort, by)), STAY_ID
    ).withColumn("n_events", F.lit(1))


def _aggregate_codes_by_group(tallied: DataFrame, by: str) -> DataFrame:
    return _with_feature(
        tallied.withColumn(by, F.explode(by))
        .groupBy(by, "code")
        .agg(*_merge_stats_aggregates())
    )


def infer_code_types_by_group(
    events: DataFrame, cohort: DataFrame, by: str = "task"
) -> DataFrame:
    """As :func:`type_codes`, for each task or site over the events of its own stays, whatever their time.

    An event is tallied once, under the set of groups that its stay is in.
    """
    return _aggregate_codes_by_group(
        _join_stay_groups(events, cohort, by)
        .groupBy(by, "code")
        .agg(*_merge_stats_aggregates()),
        by,
    )


def tally_events(events: DataFrame, cohort: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From one pass over the events: :func:`type_codes_by` task, and each stay's ``n_events``."""
    rows = _join_stay_groups(events, cohort, "task")
    tallies = _merge_stats_aggregates()
    tallied = checkpoint_table(
        rows.groupingSets([["task", "code"], [STAY_ID]], "task", "code", STAY_ID).agg(
            *tallies
        )
    )
    return _aggregate_codes_by_group(
        _filter_coded_events(tallied), "task"
    ), tallied.filter("code IS NULL").select(STAY_ID, "n_events")


def domain_versions(catalog: DataFrame) -> DataFrame:
    """The greatest ``concept_version`` that the catalog gives for each ``domain``."""
    return catalog.groupBy(get_code_domain("feature").alias("domain")).agg(
        F.max("concept_version").alias("concept_version")
    )


def code_registry(
    codes: DataFrame, catalog: DataFrame, by: Sequence[str] = ("task",)
) -> DataFrame:
    """The shareable form of typed codes: described and versioned from the catalog, with small counts raised."""
    versions = domain_versions(catalog)
    described = join_skewed(
        codes, catalog.select("feature", "description"), "feature", "left"
    )
    return join_skewed(
        described.withColumn("domain", get_code_domain("code")),
        versions,
        "domain",
        "left",
    ).select(
        *by,
        "code",
        "description",
        get_parent_code("code").alias("parent_code"),
        "concept_version",
        clamp_count("n_events").alias("event_count"),
        F.col("is_numeric").alias("is_numeric_value"),
        F.col("is_text").alias("is_text_value"),
    )


def domain_summary(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Each task's events, codes, stays and time span per domain."""
    keys = ["task", "code_domain"]
    domain = get_code_domain("code").alias("code_domain")
    per_stay = (
        _filter_coded_events(events)
        .groupBy(STAY_ID, domain)
        .agg(
            F.count("*").alias("n"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
    )
    reach = (
        join_skewed(per_stay, cohort.select("task", STAY_ID).distinct(), STAY_ID)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_events"),
            F.count("*").alias("n_stays"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
        )
    )
    variety = (
        infer_code_types_by_group(events, cohort)
        .groupBy("task", domain)
        .agg(F.count("*").alias("n_codes"))
    )
    return reach.join(variety, keys).select(
        *keys, "n_events", "n_codes", "n_stays", "first_time", "last_time"
    )


def vocabulary_coverage(
    events: DataFrame, cohort: DataFrame, features: Sequence[str | None]
) -> DataFrame:
    """Per site and feature: is it ``used`` by a shipped model, ``empty`` at this site, or ``dropped`` as unknown?

    Codes are typed over each site's own events, as they would be there. ``features`` is the vocabulary in column order.
    """
    typed = broadcast_if_small(
        infer_code_types_by_group(events, cohort, "site").select(
            "site", "code", "feature"
        )
    )
    sites = broadcast_if_small(cohort.select("site", STAY_ID).distinct())
    at_sites = join_skewed(events.select(STAY_ID, "code"), sites, STAY_ID)
    seen = (
        join_skewed(at_sites, typed, ["site", "code"])
        .groupBy("site", "feature")
        .agg(F.count("*").alias("n_events"), F.count_distinct(STAY_ID).alias("n_stays"))
    )
    columns = F.posexplode(
        F.from_json(F.lit(json.dumps(features)), "array<string>")
    ).alias("feature_index", "feature")
    listed = (
        cohort.select("site")
        .distinct()
        .select("site", columns)
        .dropna(subset="feature")
    )
    status = (
        F.when(F.col("feature_index").isNull(), "dropped")
        .when(F.col("n_events") > 0, "used")
        .otherwise("empty")
    )
    return (
        union_all([seen, listed])
        .fillna(0, ["n_events", "n_stays"])
        .groupBy("site", "feature")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("feature_index", "n_events", "n_stays")
            ]
        )
        .select(
            "site",
            "feature",
            status.alias("status"),
            "feature_index",
            "n_events",
            "n_stays",
        )
    )


def code_profile(events: DataFrame) -> DataFrame:
    """Each code's exact event counts, with its stays and its 5th, 50th and 95th percentiles estimated by sketches.

    A median a thousand times too high points to a unit fault. Only sketches of bounded size are shuffled.
    """
    finite = F.when(F.abs("numeric_value") < float("inf"), F.col("numeric_value"))
    return (
        _filter_coded_events(events)
        .select("code", F.xxhash64(STAY_ID).alias("stay"), finite.alias("value"))
        .groupBy(F.xxhash64("code"), "code")
        .agg(
            F.count("*").alias("n_events"),
            F.count("value").alias("n_values"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg("stay", _DISTINCT_SKETCH_BITS)
            ).alias("approx_stays"),
            F.percentile_approx("value", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY).alias(
                "q"
            ),
        )
        .selectExpr(
            "code",
            "n_events",
            "n_values",
            "approx_stays",
            "q[0] AS p05",
            "q[1] AS p50",
            "q[2] AS p95",
        )
    )
