WITH claims AS (
    SELECT try_cast(texts[1] AS BIGINT) AS id_pol, numbers[2] AS amount
    FROM {{delivered_fields}}
    WHERE feed = 'claim' AND len(texts) = 2
)
SELECT id_pol, claim_nb, exposure,
    coalesce(sum(amount), 0) AS total_claim_amount, count(amount) AS num_claims,
    (claim_nb > 0)::INTEGER AS has_claim, claim_nb / exposure AS claim_frequency,
    CASE WHEN claim_nb > 0 THEN total_claim_amount / claim_nb END AS avg_severity,
    total_claim_amount / exposure AS pure_premium
FROM {{ingest_policy_extract}} LEFT JOIN claims USING (id_pol)
GROUP BY id_pol, claim_nb, exposure
