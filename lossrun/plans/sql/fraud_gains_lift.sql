WITH placed AS (
    SELECT is_fraud,
        greatest(1, ceil(
            10 * (row_number() OVER (ORDER BY fraud_prob DESC, filing_id) - 1)
            / greatest(count(*) OVER () - 1, 1)
        ))::INTEGER AS decile
    FROM fraud_reviews
    WHERE is_fraud IN (0, 1) AND fraud_prob BETWEEN 0 AND 1
), deciles AS (
    SELECT decile, count(*) AS n_scores, sum(is_fraud)::BIGINT AS n_positives
    FROM placed GROUP BY decile
)
SELECT decile, n_scores, n_positives, (sum(n_positives) OVER so_far)::BIGINT AS cum_positives,
    n_positives / n_scores AS claim_rate,
    coalesce(claim_rate * sum(n_scores) OVER () / nullif(sum(n_positives) OVER (), 0), 0) AS lift,
    coalesce(100e0 * cum_positives / nullif(sum(n_positives) OVER (), 0), 0) AS cum_capture_pct,
    100e0 * sum(n_scores) OVER so_far / sum(n_scores) OVER () AS cum_filings_pct
FROM deciles
WINDOW so_far AS (ORDER BY decile)
