WITH cells AS (
    SELECT id_pol, name, value
    FROM {{clean_policies}} UNPIVOT (value FOR name IN (
        veh_age, driv_age, bonus_malus, density, exposure, has_claim, claim_frequency
    ))
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_pairs,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b USING (id_pol)
    GROUP BY ALL
), names AS (
    SELECT ['veh_age', 'driv_age', 'bonus_malus', 'density', 'exposure', 'has_claim',
        'claim_frequency'] AS listed
)
SELECT column_a, column_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM (
    SELECT column_a, unnest(listed) AS column_b
    FROM (SELECT unnest(listed) AS column_a, listed FROM names)
)
LEFT JOIN measured USING (column_a, column_b)
