SELECT model_name, count(*) AS n_scores, sum(copies - 1)::BIGINT AS n_repeats,
    count(*) FILTER (y_true IS NULL) AS n_null_label,
    count(*) FILTER (y_true NOT IN (0, 1)) AS n_bad_label,
    count(*) FILTER (y_prob IS NULL OR isnan(y_prob)) AS n_missing_prob,
    count(*) FILTER (NOT isnan(y_prob) AND y_prob NOT BETWEEN 0 AND 1) AS n_bad_prob,
    count(*) FILTER (y_true IN (0, 1) AND y_prob BETWEEN 0 AND 1) AS n_usable,
    min(y_prob) FILTER (isfinite(y_prob)) AS min_prob,
    max(y_prob) FILTER (isfinite(y_prob)) AS max_prob,
    n_null_label + n_bad_label + n_bad_prob = 0 AS passes
FROM (
    SELECT score_id, model_name, y_prob, y_true, count(*) AS copies FROM model_scores GROUP BY ALL
)
GROUP BY model_name
