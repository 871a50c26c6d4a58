SELECT id_pol, CASE
        WHEN claim_nb IS NULL THEN 'no_policy'
        WHEN claim_nb > 0 AND num_claims = 0 THEN 'no_amounts'
        WHEN claim_nb = 0 AND num_claims > 0 THEN 'unreported'
        WHEN claim_nb <> num_claims THEN 'count_mismatch'
    END AS issue,
    claim_nb, claim_rows, num_claims, total_claim_amount
FROM (
    SELECT id_pol, claim_nb, coalesce(claim_rows, 0) AS claim_rows,
        coalesce(num_claims, 0) AS num_claims, coalesce(total_claim_amount, 0) AS total_claim_amount
    FROM {{clean_policies}} FULL JOIN {{claim_totals}} USING (id_pol)
)
WHERE issue IS NOT NULL
