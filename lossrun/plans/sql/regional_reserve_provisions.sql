WITH claimants AS (
    SELECT region_code, claim_nb,
        CASE WHEN isfinite(p50) AND isfinite(p75) AND isfinite(p95)
            THEN list_sort([greatest(p50, 0), greatest(p75, 0), greatest(p95, 0)])
        END AS estimates
    FROM policies LEFT JOIN reserve_estimates USING (id_pol)
    WHERE claim_nb > 0
)
SELECT region_code, count(*) AS n_claimants, count(*) - count(estimates) AS n_unreserved,
    coalesce(sum(claim_nb) FILTER (estimates IS NOT NULL), 0)::BIGINT AS reserved_claims,
    coalesce(sum(claim_nb * estimates[1]), 0) AS p50_provision,
    coalesce(sum(claim_nb * estimates[2]), 0) AS p75_provision,
    coalesce(sum(claim_nb * estimates[3]), 0) AS p95_provision
FROM claimants
GROUP BY region_code
