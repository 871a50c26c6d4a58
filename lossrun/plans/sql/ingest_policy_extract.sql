SELECT texts[1]::BIGINT AS id_pol,
    coalesce(try_cast(trunc(numbers[2]) AS INTEGER), 0) AS claim_nb,
    CASE WHEN numbers[3] < 1e-6 THEN 1e-6 ELSE numbers[3] END AS exposure,
    texts[4] AS area, try_cast(trunc(numbers[5]) AS INTEGER) AS veh_power,
    numbers[6] AS veh_age, numbers[7] AS driv_age, numbers[8] AS bonus_malus,
    texts[9] AS veh_brand, texts[10] AS veh_gas, numbers[11] AS density, texts[12] AS region_code
FROM {{delivered_fields}}
WHERE feed = 'policy' AND len(texts) = 12
QUALIFY row_number() OVER (PARTITION BY texts[1]::BIGINT ORDER BY line_id DESC) = 1
