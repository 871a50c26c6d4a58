WITH audited AS (
    SELECT has_claim, freq_boosted, veh_brand, area, CASE
        WHEN driv_age < 0 THEN NULL WHEN driv_age < 25 THEN '<25' WHEN driv_age < 40 THEN '25-40'
        WHEN driv_age < 60 THEN '40-60' WHEN driv_age < 200 THEN '60+' END AS age_band
    FROM {{priced_policies}}
)
SELECT column_name, category, count(*) AS n_policies, avg(has_claim) AS actual_rate,
    avg(freq_boosted) AS pred_mean,
    avg(freq_boosted) / nullif(any_value(overall), 0) AS impact_ratio,
    coalesce(impact_ratio > 1.25 OR impact_ratio < 0.8, false) AS needs_review
FROM (SELECT *, avg(freq_boosted) OVER () AS overall FROM audited)
    UNPIVOT (category FOR column_name IN (veh_brand, area, age_band))
GROUP BY column_name, category
