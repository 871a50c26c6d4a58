SELECT model_name, month_start, sum(n)::BIGINT AS n_scores, sum(n * gap) / sum(n) AS ece,
    max(gap) AS mce, round(ece, 9) > 0.01 AS recalibrate
FROM (
    SELECT model_name, month_start, count(*) AS n, abs(avg(y_true) - avg(y_prob)) AS gap
    FROM {{usable_scores}}
    GROUP BY model_name, month_start, bin_no
)
GROUP BY model_name, month_start
