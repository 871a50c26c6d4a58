WITH encoded AS (
    SELECT id_pol, 'te_' || name AS name,
        (coalesce(sum(has_claim) OVER earlier, 0) + avg(has_claim) OVER ())
        / (count(*) OVER earlier + 1) AS encoding
    FROM {{policy_categories}}
    WINDOW earlier AS (
        PARTITION BY name, category ORDER BY md5(id_pol::VARCHAR || ':42'), id_pol
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
PIVOT encoded ON name IN (te_veh_brand, te_veh_gas, te_area, te_region_code, te_veh_power)
USING max(encoding) GROUP BY id_pol
