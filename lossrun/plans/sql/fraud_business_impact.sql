WITH judged AS (
    SELECT is_fraud, fraud_prob, unnest(['default', 'optimal']) AS choice,
        unnest([0.5e0,
            (SELECT threshold FROM {{fraud_cost_curve}} ORDER BY total_cost, threshold LIMIT 1)])
        AS threshold
    FROM fraud_reviews
    WHERE is_fraud IN (0, 1) AND isfinite(fraud_prob) AND fraud_prob BETWEEN 0 AND 1
)
SELECT choice, threshold,
    count(*) FILTER (fraud_prob >= threshold AND is_fraud = 1) AS tp,
    count(*) FILTER (fraud_prob >= threshold AND is_fraud = 0) AS fp,
    count(*) FILTER (fraud_prob < threshold AND is_fraud = 1) AS fn,
    count(*) FILTER (fraud_prob < threshold AND is_fraud = 0) AS tn,
    5000 * (tp + fn) AS baseline_cost, 5000 * fn + 150 * fp AS model_cost,
    baseline_cost - model_cost AS savings
FROM judged
GROUP BY choice, threshold
