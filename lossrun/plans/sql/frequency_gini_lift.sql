WITH cases AS (
    SELECT has_claim AS y_true, unnest(['glm', 'boosted']) AS bucket,
        unnest([freq_glm, freq_boosted]) AS y_prob
    FROM {{priced_policies}}
    WHERE freq_glm IS NOT NULL AND freq_boosted IS NOT NULL
)
SELECT coalesce(max(n_scores), 0) AS n_policies, coalesce(max(n_positives), 0) AS n_claimants,
    max(2 * auc - 1) FILTER (bucket = 'glm') AS gini_glm,
    max(2 * auc - 1) FILTER (bucket = 'boosted') AS gini_boosted,
    100 * (gini_boosted - gini_glm) / nullif(abs(gini_glm), 0) AS lift_pct
FROM {{rank_sum_auc}}
