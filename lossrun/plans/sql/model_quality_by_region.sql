WITH cases AS (
    SELECT s.*, region_code, struct_pack(model_name, region_code) AS bucket
    FROM {{usable_scores}} s JOIN policies USING (id_pol)
    WHERE region_code IS NOT NULL
)
SELECT model_name, region_code, count(*) AS n_scores, count(DISTINCT id_pol) AS n_policies,
    avg(y_true) AS claim_rate, avg(y_prob) AS mean_prob, avg((y_prob - y_true) ** 2) AS brier_score,
    any_value(auc) AS roc_auc
FROM cases JOIN {{rank_sum_auc}} USING (bucket)
GROUP BY model_name, region_code
