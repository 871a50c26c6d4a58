SELECT age_band, count(id_pol) AS n_policies,
    count(id_pol) / nullif((SELECT count(*) FROM policies), 0) AS policy_share,
    avg(has_claim) AS claim_rate
FROM (VALUES
    ('18-25', 17, 25), ('26-35', 25, 35), ('36-45', 35, 45),
    ('46-55', 45, 55), ('56-65', 55, 65), ('65+', 65, 100)
) bands (age_band, above, up_to)
LEFT JOIN {{clean_policies}} ON driv_age > above AND driv_age <= up_to
GROUP BY age_band
