WITH cells AS (
    SELECT name AS column_name, category FROM {{policy_categories}}
    UNION ALL SELECT 'claim_nb', claim_nb::VARCHAR FROM {{clean_policies}}
    UNION ALL SELECT 'has_claim', has_claim::VARCHAR FROM {{clean_policies}}
)
SELECT column_name, category, count(*) AS n_policies,
    100e0 * count(*) / (SELECT count(*) FROM policies) AS pct,
    count(*) OVER (PARTITION BY column_name) AS n_distinct,
    row_number() OVER (PARTITION BY column_name ORDER BY category) AS option_no,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) = 1 AS is_top
FROM cells
WHERE category IS NOT NULL
GROUP BY column_name, category
