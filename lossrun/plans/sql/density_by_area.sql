SELECT area, count(density) AS policy_count, median(density) AS median_density
FROM {{clean_policies}}
WHERE area IS NOT NULL
GROUP BY area
