SELECT region_code, area, count(*) AS n_policies, quantile_cont(avg_severity, 0.5) AS p50,
    quantile_cont(avg_severity, 0.75) AS p75, quantile_cont(avg_severity, 0.95) AS p95
FROM {{analytical_table}}
WHERE avg_severity > 0 AND region_code IS NOT NULL AND area IS NOT NULL
GROUP BY region_code, area
