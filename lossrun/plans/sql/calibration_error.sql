SELECT *, row_number() OVER (ORDER BY round(ece, 9), model_name) = 1 AS is_best
FROM (
    SELECT model_name, sum(n_scores)::BIGINT AS n_scores,
        sum(weight * abs(claim_rate - mean_prob)) AS ece, max(abs(claim_rate - mean_prob)) AS mce
    FROM {{reliability_table}}
    GROUP BY model_name
)
