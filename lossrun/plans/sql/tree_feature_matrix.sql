WITH modes AS (SELECT DISTINCT name, mode FROM {{category_codes}})
SELECT id_pol,
    coalesce(veh_age, median(veh_age) OVER ()) AS veh_age,
    coalesce(driv_age, median(driv_age) OVER ()) AS driv_age,
    coalesce(bonus_malus, median(bonus_malus) OVER ()) AS bonus_malus,
    coalesce(density, median(density) OVER ()) AS density,
    coalesce(exposure, median(exposure) OVER ()) AS exposure,
    coalesce(veh_brand, (SELECT mode FROM modes WHERE name = 'veh_brand')) AS veh_brand,
    coalesce(veh_gas, (SELECT mode FROM modes WHERE name = 'veh_gas')) AS veh_gas,
    coalesce(area, (SELECT mode FROM modes WHERE name = 'area')) AS area,
    coalesce(region_code, (SELECT mode FROM modes WHERE name = 'region_code')) AS region_code,
    coalesce(veh_power::VARCHAR, (SELECT mode FROM modes WHERE name = 'veh_power')) AS veh_power
FROM {{clean_policies}}
