SELECT DISTINCT fraud_prob AS threshold,
    (sum(is_fraud) OVER from_here)::BIGINT AS tp, (sum(1 - is_fraud) OVER from_here)::BIGINT AS fp,
    (sum(is_fraud) OVER ())::BIGINT - tp AS fn,
    tp / (tp + fp) AS alert_precision, tp / nullif(tp + fn, 0) AS alert_recall,
    5000 * fn + 150 * fp AS total_cost
FROM fraud_reviews
WHERE is_fraud IN (0, 1) AND isfinite(fraud_prob) AND fraud_prob BETWEEN 0 AND 1
WINDOW from_here AS (ORDER BY fraud_prob DESC)
