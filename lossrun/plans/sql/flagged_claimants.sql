-- The claimants of the analytical table with the four fraud flags.
SELECT *,
    coalesce(driv_age < 25 OR driv_age > 75, false)::INTEGER AS high_risk_driver,
    coalesce(density > 500, false)::INTEGER AS urban_area,
    coalesce(bonus_malus > 100, false)::INTEGER AS penalised_driver,
    urban_area * penalised_driver AS risk_interaction
FROM {{analytical_table}}
WHERE claim_nb > 0
