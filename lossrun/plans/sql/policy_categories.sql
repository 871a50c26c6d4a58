-- The five categorical rating columns as text in long form.
SELECT id_pol, has_claim, name, category
FROM (
    SELECT id_pol, has_claim, veh_brand, veh_gas, area, region_code, veh_power::VARCHAR AS veh_power
    FROM {{clean_policies}}
) UNPIVOT INCLUDE NULLS (category FOR name IN (veh_brand, veh_gas, area, region_code, veh_power))
