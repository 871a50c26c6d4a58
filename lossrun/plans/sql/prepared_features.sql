-- The fifteen linear features of "policies", given the tables "scalers" and "codes".
WITH numbers AS (
    SELECT id_pol, 'z_' || name AS name, coalesce((coalesce(value, fill) - mean) / sd, 0) AS z
    FROM {{policy_numbers}} LEFT JOIN scalers USING (name)
), categories AS (
    SELECT id_pol, 'code_' || p.name AS name,
        coalesce(CASE WHEN p.category IS NULL THEN m.mode_code ELSE c.code END, -1) AS code
    FROM {{policy_categories}} p
    LEFT JOIN codes c ON p.name = c.name AND p.category = c.category
    LEFT JOIN (SELECT DISTINCT name, mode_code FROM codes) m ON p.name = m.name
)
SELECT *
FROM (
    PIVOT numbers ON name IN (
        z_veh_age, z_driv_age, z_bonus_malus, z_exposure, z_log_density, z_driv_age_sq,
        z_bm_excess, z_young_driver, z_senior_driver, z_new_vehicle
    ) USING max(z) GROUP BY id_pol
) JOIN (
    PIVOT categories ON name IN (
        code_veh_brand, code_veh_gas, code_area, code_region_code, code_veh_power
    ) USING max(code) GROUP BY id_pol
) USING (id_pol)
