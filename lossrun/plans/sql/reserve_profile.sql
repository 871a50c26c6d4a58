WITH estimates AS (
    SELECT unnest(['p50', 'p75', 'p95']) AS reserve_level, unnest([p50, p75, p95]) AS estimate
    FROM {{analytical_table}} JOIN reserve_estimates USING (id_pol)
    WHERE avg_severity > 0
)
SELECT reserve_level, count(estimate) AS n_values, avg(estimate) AS mean_value,
    stddev_samp(estimate) AS sd, min(estimate) AS min_value,
    quantile_cont(estimate, 0.25) AS q25, quantile_cont(estimate, 0.5) AS q50,
    quantile_cont(estimate, 0.75) AS q75, max(estimate) AS max_value
FROM (VALUES ('p50'), ('p75'), ('p95')) levels (reserve_level)
LEFT JOIN (SELECT * FROM estimates WHERE isfinite(estimate)) USING (reserve_level)
GROUP BY reserve_level
