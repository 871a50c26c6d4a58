WITH scalers AS {{number_scalers}}, codes AS {{category_codes}},
quotes AS (
    SELECT DISTINCT quote_id AS id_pol, 0 AS claim_nb, * EXCLUDE (quote_id) FROM quote_requests
),
densities AS (SELECT CASE WHEN density > -1 THEN density END AS density FROM {{clean_policies}}),
logged AS (
    SELECT ln(1 + coalesce(density, (SELECT median(density) FROM densities))) AS value
        FROM densities
),
logged_quotes AS (
    SELECT id_pol, ln(1 + coalesce(
        CASE WHEN isfinite(density) AND density > -1 THEN density END,
        (SELECT median(density) FROM densities)
    )) AS value
    FROM quotes
)
SELECT id_pol AS quote_id, COLUMNS('^z_'),
    coalesce(
        (value - (SELECT avg(value) FROM logged))
        / (SELECT CASE WHEN min(value) < max(value) THEN stddev_pop(value) END FROM logged), 0
    ) AS z_density_logged,
    COLUMNS('^code_')
FROM (WITH policies AS (SELECT * FROM quotes) SELECT * FROM {{prepared_features}})
JOIN logged_quotes USING (id_pol)
