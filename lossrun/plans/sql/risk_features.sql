SELECT id_pol,
    CASE WHEN density > -1 THEN ln(1 + density) END AS log_density,
    driv_age * driv_age AS driv_age_sq,
    CASE WHEN bonus_malus > 100 THEN bonus_malus - 100 WHEN bonus_malus <= 100 THEN 0 END
        AS bm_excess,
    coalesce(driv_age < 25, false)::DOUBLE AS young_driver,
    coalesce(driv_age > 70, false)::DOUBLE AS senior_driver,
    coalesce(veh_age < 2, false)::DOUBLE AS new_vehicle
FROM {{clean_policies}}
