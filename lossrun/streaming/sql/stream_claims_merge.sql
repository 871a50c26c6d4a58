WITH filed AS (
    SELECT id_pol, count(*) AS filings, count(*) FILTER (isfinite(claim_amount)) AS amounts,
        sum(claim_amount) FILTER (isfinite(claim_amount)) AS total
    FROM (SELECT DISTINCT filing_id, id_pol, claim_amount FROM claim_filings)
    GROUP BY id_pol
), merged AS (
    SELECT id_pol, exposure, coalesce(filings, 0) AS new_filings,
        claim_nb + coalesce(filings, 0) AS claim_nb,
        total_claim_amount + coalesce(total, 0) AS total_claim_amount,
        num_claims + coalesce(amounts, 0) AS num_claims
    FROM {{analytical_table}} LEFT JOIN filed USING (id_pol)
)
SELECT * EXCLUDE (exposure), (claim_nb > 0)::INTEGER AS has_claim,
    claim_nb / exposure AS claim_frequency,
    CASE WHEN claim_nb > 0 THEN total_claim_amount / claim_nb END AS avg_severity,
    total_claim_amount / exposure AS pure_premium
FROM merged
