SELECT coalesce(p.id_pol, t.id_pol) AS id_pol,
    CASE WHEN p.id_pol IS NULL THEN 'no_policy' WHEN n IS NULL THEN 'no_prediction'
        ELSE 'repeated' END AS issue,
    coalesce(n, 0) AS prediction_rows
FROM policies p
FULL JOIN (SELECT id_pol, count(*) AS n FROM tariff_predictions GROUP BY id_pol) t
    ON p.id_pol = t.id_pol
WHERE p.id_pol IS NULL OR n IS DISTINCT FROM 1
