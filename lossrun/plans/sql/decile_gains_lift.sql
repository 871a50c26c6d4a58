WITH placed AS (
    SELECT model_name, y_true,
        CASE WHEN isfinite(exposure) AND exposure > 0 THEN exposure ELSE 0 END AS weight,
        greatest(1, ceil(
            10 * (row_number() OVER (PARTITION BY model_name ORDER BY y_prob DESC, score_id) - 1)
            / greatest(count(*) OVER (PARTITION BY model_name) - 1, 1)
        ))::INTEGER AS decile
    FROM {{usable_scores}}
), deciles AS (
    SELECT model_name, decile, count(*) AS n_scores, sum(y_true)::BIGINT AS n_positives,
        sum(weight) AS weight
    FROM placed GROUP BY ALL
)
SELECT model_name, decile, n_scores, n_positives,
    (sum(n_positives) OVER so_far)::BIGINT AS cum_positives, n_positives / n_scores AS claim_rate,
    coalesce(claim_rate * sum(n_scores) OVER whole / nullif(sum(n_positives) OVER whole, 0), 0)
        AS lift,
    coalesce(100e0 * cum_positives / nullif(sum(n_positives) OVER whole, 0), 0) AS cum_capture_pct,
    100 * sum(weight) OVER so_far / nullif(sum(weight) OVER whole, 0) AS cum_exposure_pct
FROM deciles
WINDOW whole AS (PARTITION BY model_name), so_far AS (PARTITION BY model_name ORDER BY decile)
