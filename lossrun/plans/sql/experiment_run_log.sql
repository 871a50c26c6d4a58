SELECT run_name, CASE WHEN entry_name IN ('threshold', 'n_bins') THEN 'param' ELSE 'metric' END
    AS kind,
    entry_name, amount
FROM (
    SELECT model_name AS run_name, 0.5e0 AS threshold, 10e0 AS n_bins,
        roc_auc, gini, avg_precision, brier_score, cohen_kappa, ece, mce
    FROM {{classification_report}} JOIN {{calibration_error}} USING (model_name)
) UNPIVOT INCLUDE NULLS (amount FOR entry_name IN (COLUMNS(* EXCLUDE (run_name))))
