SELECT *, row_number() OVER (ORDER BY pred_pure_premium DESC NULLS LAST, region_code)::INTEGER
    AS risk_rank
FROM (
    SELECT region_code, count(*) AS n_policies, avg(has_claim) AS actual_claim_rate,
        avg(freq_boosted) AS pred_frequency, avg(sev_glm) AS pred_severity,
        pred_frequency * pred_severity AS pred_pure_premium
    FROM {{priced_policies}}
    WHERE region_code IS NOT NULL
    GROUP BY region_code
)
