WITH prices AS (
    SELECT exposure, total_claim_amount, unnest(['glm', 'boosted']) AS severity_model,
        unnest([freq_boosted * sev_glm, freq_boosted * sev_boosted]) AS price
    FROM {{priced_policies}}
    WHERE exposure IS NOT NULL
)
SELECT severity_model, count(price) AS n_policies, coalesce(sum(exposure), 0) AS total_exposure,
    sum(total_claim_amount) / sum(exposure) AS actual_loss_cost,
    sum(price * exposure) / sum(exposure) AS predicted_loss_cost,
    predicted_loss_cost / nullif(actual_loss_cost, 0) AS ratio
FROM (VALUES ('glm'), ('boosted')) models (severity_model)
LEFT JOIN (SELECT * FROM prices WHERE price IS NOT NULL) USING (severity_model)
GROUP BY severity_model
