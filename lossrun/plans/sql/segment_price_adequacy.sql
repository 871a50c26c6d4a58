WITH memberships AS (
    SELECT freq_boosted * sev_glm * exposure AS predicted_loss, exposure, total_claim_amount,
        unnest(['penalised_driver', 'young_driver', 'senior_driver', 'new_vehicle', 'urban_area'])
            AS segment,
        unnest([bonus_malus > 100, driv_age < 25, driv_age > 70, veh_age < 2, density > 500])
            IS TRUE AS in_segment
    FROM {{priced_policies}}
)
SELECT segment, in_segment, count(predicted_loss) AS n_policies,
    coalesce(sum(exposure) FILTER (predicted_loss IS NOT NULL), 0) AS total_exposure,
    sum(total_claim_amount) FILTER (predicted_loss IS NOT NULL) / total_exposure
        AS actual_loss_cost,
    sum(predicted_loss) / total_exposure AS predicted_loss_cost,
    predicted_loss_cost / nullif(actual_loss_cost, 0) AS ratio
FROM memberships
GROUP BY segment, in_segment
