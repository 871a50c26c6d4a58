SELECT id_pol, freq_boosted AS pred_frequency, sev_glm AS pred_severity,
    freq_boosted * sev_glm AS pred_pure_premium, pure_premium AS actual_pure_premium
FROM {{priced_policies}}
