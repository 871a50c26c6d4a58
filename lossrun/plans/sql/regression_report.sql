WITH actuals AS (
    SELECT t.*, CASE WHEN p.exposure > 0 THEN claim_frequency END AS frequency,
        CASE WHEN avg_severity > 0 THEN avg_severity END AS severity
    FROM {{priced_policies}} t JOIN policies p USING (id_pol)
), errors AS (
    SELECT model_name, actual, abs(predicted - actual) AS error
    FROM (
        SELECT unnest(['freq_glm', 'freq_boosted', 'sev_glm', 'sev_boosted']) AS model_name,
            unnest([freq_glm, freq_boosted, sev_glm, sev_boosted]) AS predicted,
            unnest([frequency, frequency, severity, severity]) AS actual
        FROM actuals
    )
)
SELECT model_name, count(error) AS n_policies, avg(error) AS mae, sqrt(avg(error * error)) AS rmse,
    avg(error / greatest(actual, 1e-6)) AS mape
FROM (VALUES ('freq_glm'), ('freq_boosted'), ('sev_glm'), ('sev_boosted')) models (model_name)
LEFT JOIN errors USING (model_name)
GROUP BY model_name
