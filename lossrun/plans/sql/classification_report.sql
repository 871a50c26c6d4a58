WITH cases AS (
    SELECT *, model_name AS bucket,
        avg(y_true) OVER (PARTITION BY model_name ORDER BY y_prob DESC) AS precision_from_here
    FROM {{usable_scores}}
)
SELECT model_name, count(*) AS n_scores,
    count(*) FILTER (y_prob >= 0.5 AND y_true = 1) AS tp,
    count(*) FILTER (y_prob >= 0.5 AND y_true = 0) AS fp,
    count(*) FILTER (y_prob < 0.5 AND y_true = 1) AS fn,
    count(*) FILTER (y_prob < 0.5 AND y_true = 0) AS tn,
    any_value(auc) AS roc_auc, 2 * roc_auc - 1 AS gini,
    avg(precision_from_here) FILTER (y_true = 1) AS avg_precision,
    avg((y_prob - y_true) ** 2) AS brier_score,
    2 * (tp * tn - fp * fn) / nullif((tp + fp) * (fp + tn) + (tp + fn) * (fn + tn), 0)
        AS cohen_kappa
FROM cases JOIN {{rank_sum_auc}} USING (bucket)
GROUP BY model_name
