SELECT name AS column_name, category, count(*) AS n_policies,
    sum(has_claim)::DOUBLE / count(*) AS claim_rate,
    (SELECT avg(has_claim) FROM {{clean_policies}}) AS portfolio_rate,
    row_number() OVER (PARTITION BY name ORDER BY claim_rate DESC, category)::INTEGER AS rate_rank
FROM {{policy_categories}}
WHERE name IN ('veh_brand', 'area', 'region_code') AND category IS NOT NULL
GROUP BY name, category
