WITH ranked AS (
    SELECT claim_amount, row_number() OVER (ORDER BY claim_amount DESC) - 1 AS n_costlier,
        count(*) OVER () AS all_claims, sum(claim_amount) OVER () AS whole_loss
    FROM claim_amounts
    WHERE isfinite(claim_amount) AND claim_amount > 0
)
SELECT top_pct, count(claim_amount) AS n_claims, min(claim_amount) AS least_amount,
    coalesce(sum(claim_amount), 0) AS total_amount,
    100 * sum(claim_amount) / max(whole_loss) AS loss_pct
FROM (VALUES (1), (5), (10), (25), (50), (100)) tops (top_pct)
LEFT JOIN ranked ON 100 * n_costlier < top_pct * all_claims
GROUP BY top_pct
