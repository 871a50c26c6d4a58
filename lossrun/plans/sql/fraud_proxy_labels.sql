SELECT id_pol, avg_severity, high_risk_driver, urban_area, penalised_driver, risk_interaction,
    coalesce(
        avg_severity > quantile_cont(avg_severity, 0.975) OVER ()
        OR (avg_severity > quantile_cont(avg_severity, 0.9) OVER () AND bonus_malus > 100)
        OR (avg_severity > quantile_cont(avg_severity, 0.95) OVER () AND veh_age < 2),
        false
    )::INTEGER AS fraud_proxy
FROM {{flagged_claimants}}
