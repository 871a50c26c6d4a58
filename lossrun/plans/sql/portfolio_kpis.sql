SELECT count(*) AS n_policies, count(*) FILTER (claim_nb > 0) AS n_claimants,
    coalesce(sum(claim_nb), 0)::BIGINT AS total_claims, avg(has_claim) AS claim_rate,
    coalesce(sum(exposure), 0) AS total_exposure, avg(exposure) AS mean_exposure,
    avg(avg_severity) AS mean_severity,
    (n_policies - n_claimants) / greatest(n_claimants, 1) AS pos_weight
FROM {{analytical_table}}
