WITH counts AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM {{analytical_table}} JOIN {{risk_features}} USING (id_pol)
)
SELECT column_name, missing_count,
    100e0 * missing_count / nullif((SELECT count(*) FROM policies), 0) AS missing_pct
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
