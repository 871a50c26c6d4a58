WITH cells AS (
    SELECT id_pol, name, coalesce(value, median(value) OVER (PARTITION BY name)) AS filled
    FROM {{flagged_claimants}} UNPIVOT INCLUDE NULLS (value FOR name IN (
        veh_age, driv_age, bonus_malus, density, exposure,
        high_risk_driver, urban_area, penalised_driver, risk_interaction
    ))
), scaled AS (
    SELECT id_pol, 'z_' || name AS name, CASE
        WHEN min(filled) OVER feature < max(filled) OVER feature
        THEN (filled - avg(filled) OVER feature) / stddev_pop(filled) OVER feature
        ELSE 0 END AS z
    FROM cells
    WINDOW feature AS (PARTITION BY name)
)
PIVOT scaled ON name IN (
    z_veh_age, z_driv_age, z_bonus_malus, z_density, z_exposure,
    z_high_risk_driver, z_urban_area, z_penalised_driver, z_risk_interaction
) USING max(z) GROUP BY id_pol
