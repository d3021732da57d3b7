"""DuckDB SQL equivalents of :mod:`staycast.queries.models`, where possible. Fitted models are tested by holdout accuracy."""

BASE_RATE_RISKS = """
SELECT task, prediction_id, site, split, IF(rate IS NULL, 'no_train_rows', 'one_class') AS reason,
       coalesce(rate, 0) AS y_prob, (y_prob >= 0.5)::INT AS y_pred
FROM (
    SELECT *, avg(IF(label = 1, 1, 0)) FILTER (split = 'train') OVER (PARTITION BY site, task) AS rate FROM task_cohort
) WHERE rate IS NULL OR rate IN (0, 1)
"""
