-- Claim rows, finite amounts and their sum for each policy number.
SELECT id_pol, count(*) AS claim_rows,
    count(*) FILTER (isfinite(claim_amount)) AS num_claims,
    coalesce(sum(claim_amount) FILTER (isfinite(claim_amount)), 0) AS total_claim_amount
FROM claim_amounts
WHERE id_pol IS NOT NULL
GROUP BY id_pol
