SELECT model_name, bin_no, count(*) AS n_scores, avg(y_prob) AS mean_prob,
    avg(y_true) AS claim_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS weight
FROM {{usable_scores}}
GROUP BY model_name, bin_no
