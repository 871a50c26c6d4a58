WITH portfolio AS {{analytical_table}},
points (series_name, n_bins, x) AS (
    SELECT 'driv_age', 50, driv_age FROM portfolio WHERE driv_age IS NOT NULL
    UNION ALL SELECT 'bonus_malus', 60, bonus_malus FROM portfolio WHERE bonus_malus IS NOT NULL
    UNION ALL SELECT 'id_pol', 50, id_pol::DOUBLE FROM portfolio
    UNION ALL SELECT 'log_severity', 60, ln(1 + avg_severity) FROM portfolio WHERE avg_severity > -1
    UNION ALL SELECT 'positive_severity', 100, avg_severity FROM portfolio WHERE avg_severity > 0
), axes AS (
    SELECT series_name, n_bins, min(x) AS lo, max(x) AS hi, count(*) AS n FROM points GROUP BY ALL
), counts AS (
    SELECT series_name, count(*) AS in_bin,
        CASE WHEN hi = lo THEN 0 ELSE least(floor(n_bins * (x - lo) / (hi - lo)), n_bins - 1) END
            AS bin_no
    FROM points JOIN axes USING (series_name, n_bins)
    GROUP BY ALL
), bins AS (
    SELECT *, (hi - lo) / n_bins AS width, unnest(range(n_bins))::INTEGER AS bin_no FROM axes
)
SELECT b.series_name, b.bin_no, lo + b.bin_no * width AS lower_edge, width,
    coalesce(in_bin, 0) AS n_values, n_values / nullif(n * width, 0) AS prob_density
FROM bins b LEFT JOIN counts c ON b.series_name = c.series_name AND b.bin_no = c.bin_no
