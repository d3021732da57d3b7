"""Summary statistics for cohorts and their feature matrices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.columns import PREDICTION_KEYS, STAY_ID
from staycast.functions.disclosure import mask_small_cells
from staycast.functions.hashing import fingerprint, set_hash
from staycast.functions.labels import binary_label, is_positive
from staycast.functions.text import normalize_text, has_text
from staycast.operators.counts import total_count
from staycast.operators.ordering import quantile, value_distribution

_CATEGORY_VARIABLES = {
    "sex": "sex_category",
    "race": "race_category",
    "ethnicity": "ethnicity_category",
}


def class_sizes(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the ``positives`` and ``negatives`` in each group."""
    return df.groupBy(*by).agg(
        F.count_if(is_positive()).alias("positives"),
        F.count_if(~is_positive()).alias("negatives"),
    )


def cohort_summary(
    cohort: DataFrame, by: Sequence[str] = ("task", "split")
) -> DataFrame:
    """Return row, class, stay and hospitalization counts per group, with prevalence and the class-balancing weight."""
    hospitalization_counts = class_sizes(cohort, [*by, STAY_ID, "hospitalization_id"])
    return hospitalization_counts.groupBy(*by).agg(
        F.expr("sum(positives + negatives) AS n_rows"),
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        F.count_distinct(STAY_ID).alias("n_stays"),
        F.count_distinct("hospitalization_id").alias("n_hospitalizations"),
        F.count_distinct(F.when(F.col("positives") > 0, F.col(STAY_ID))).alias(
            "positive_stays"
        ),
        F.expr("sum(positives) / sum(positives + negatives) AS prevalence"),
        F.expr(
            "coalesce(try_divide(sum(negatives), sum(positives)), 1) AS positive_weight"
        ),
    )


def cohort_fingerprints(cohort: DataFrame, by: Sequence[str] = ("task",)) -> DataFrame:
    """Return counts and order-independent hashes of each group's prediction IDs and stay IDs."""
    stays = cohort.groupBy(*by, STAY_ID).agg(
        F.count("*").alias("n"), set_hash("prediction_id").alias("ids")
    )
    return stays.groupBy(*by).agg(
        F.sum("n").alias("n_predictions"),
        F.count("*").alias("n_stays"),
        fingerprint(F.sum("n"), F.bit_xor("ids")).alias("ids_hash"),
        fingerprint(F.count("*"), set_hash(STAY_ID)).alias("stays_hash"),
    )


def _count_with_margins(
    df: DataFrame, by: Sequence[str], *keys: Column | str
) -> DataFrame:
    """Count rows per group, split, label and keys, then replicate the counts for the ``total`` and ``all`` margins."""
    counts = df.groupBy(*by, "split", binary_label().alias("label"), *keys).agg(
        F.count("*").alias("n")
    )
    return counts.withColumn(
        "split", F.explode(F.array("split", F.lit("total")))
    ).withColumn(
        "label_group", F.explode(F.array(F.col("label").cast("string"), F.lit("all")))
    )


def _size_and_age(cohort: DataFrame, by: Sequence[str]) -> DataFrame:
    group_cols = [*by, "split", "label_group"]
    age_histogram = (
        _count_with_margins(cohort, by, F.col("age_at_admission").alias("value"))
        .groupBy(*group_cols, "value")
        .agg(F.sum("n").alias("n"), F.expr("sum(n * label) AS positives"))
        .withColumn("weight", F.expr("IF(value IS NULL, 0, n)"))
    )
    sum_of_squares_sql = "sum(weight * value * value) - try_divide(pow(sum(weight * value), 2), sum(weight))"
    variance_sql = f"try_divide({sum_of_squares_sql}, sum(weight) - 1)"
    group_stats = (
        value_distribution(age_histogram, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(positives) / sum(n) AS prevalence"),
            F.expr("sum(weight) AS n_ages"),
            F.expr("try_divide(sum(weight * value), sum(weight)) AS mean"),
            F.expr(f"IF(min(value) = max(value), 0, sqrt(abs({variance_sql}))) AS sd"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
        )
    )
    age_stack_args = ", ".join(
        f"'age', '{name}', n_ages, {name}"
        for name in ("mean", "sd", "q1", "median", "q3")
    )
    return group_stats.selectExpr(
        *group_cols,
        f"stack(6, 'rows', 'prevalence', n_rows, prevalence, {age_stack_args}) AS (variable, statistic, n, value)",
    )


def _category_shares(cohort: DataFrame, by: Sequence[str]) -> DataFrame:
    group_cols = [*by, "split", "label_group"]
    unpivoted = _count_with_margins(cohort, by, *_CATEGORY_VARIABLES.values()).unpivot(
        [*group_cols, "n"],
        [
            F.col(column).alias(variable)
            for variable, column in _CATEGORY_VARIABLES.items()
        ],
        "variable",
        "written",
    )
    category = F.when(has_text("written"), normalize_text("written")).otherwise(
        "missing"
    )
    category_counts = unpivoted.groupBy(
        *group_cols, "variable", category.alias("statistic")
    ).agg(F.sum("n").alias("n"))
    return category_counts.withColumn(
        "value",
        F.col("n") / F.sum("n").over(Window.partitionBy(*group_cols, "variable")),
    )


def table_one(cohort: DataFrame, by: Sequence[str] = ("task",)) -> DataFrame:
    """Build a study's Table 1: prevalence, age and demographic proportions by split and label, with small cells masked.

    One row per group, ``split`` (including ``total``), ``label_group`` (including ``all``), ``variable`` and ``statistic``.
    """
    return mask_small_cells(
        _size_and_age(cohort, by).unionByName(_category_shares(cohort, by)), ["value"]
    )


def table_one_counts(cohort: DataFrame, by: Sequence[str] = ("task",)) -> DataFrame:
    """Return the unmasked :func:`table_one` counts ``n`` for the ``rows`` variable and the categorical variables."""
    category_counts = _category_shares(cohort, by).drop("value")
    # Every row is in exactly one category per variable, so summing over any single variable gives the group size.
    group_sizes = (
        category_counts.filter("variable = 'sex'")
        .groupBy(*by, "split", "label_group")
        .agg(F.sum("n").alias("n"))
    )
    return category_counts.unionByName(
        group_sizes.withColumns(
            {"variable": F.lit("rows"), "statistic": F.lit("prevalence")}
        )
    )


def feature_summary(counts: DataFrame, width: Column | int) -> DataFrame:
    """Compute the shape and sparsity of each task's matrix (predictions by ``width`` features) in a single pass."""
    feature_stats = (
        counts.select(
            "task", F.posexplode_outer("counts").alias("place", "feature", "n")
        )
        .groupBy("task", "feature")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS rows_begun"),
            F.count("n").alias("cells"),
            F.sum("n").alias("n"),
        )
    )
    return (
        feature_stats.groupBy("task")
        .agg(
            F.expr("sum(rows_begun) AS n_rows"),
            F.expr("sum(cells) AS stored_cells"),
            F.expr("coalesce(sum(n), 0) AS total_count"),
            F.expr("sum(IF(feature IS NULL, rows_begun, 0)) AS empty_rows"),
            F.expr("count(feature) AS filled_columns"),
        )
        .withColumn("width", F.lit(width).cast("long"))
        .selectExpr(
            "task",
            "n_rows",
            "width",
            "stored_cells",
            "total_count",
            "empty_rows",
            "width - filled_columns AS empty_columns",
            "try_divide(stored_cells, n_rows * width) AS density",
        )
    )


def prediction_profiles(counts: DataFrame) -> DataFrame:
    """Return each prediction's ``n_features``, ``n_events`` and most frequent feature, breaking ties by ascending name."""
    argmax_sql = (
        "int(array_position(map_values(counts), array_max(map_values(counts))))"
    )
    return counts.select(
        *PREDICTION_KEYS,
        F.expr("bigint(size(counts)) AS n_features"),
        total_count().alias("n_events"),
        F.expr(f"element_at(map_keys(counts), {argmax_sql}) AS top_feature"),
    )
