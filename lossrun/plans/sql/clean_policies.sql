-- Policies with non-finite numbers nulled and exposure floored.
SELECT *, (claim_nb > 0)::INTEGER AS has_claim, claim_nb / exposure AS claim_frequency
FROM (
    SELECT id_pol, coalesce(claim_nb, 0) AS claim_nb,
        CASE WHEN isfinite(exposure) THEN greatest(exposure, 1e-6) END AS exposure,
        area, veh_power,
        CASE WHEN isfinite(veh_age) THEN veh_age END AS veh_age,
        CASE WHEN isfinite(driv_age) THEN driv_age END AS driv_age,
        CASE WHEN isfinite(bonus_malus) THEN bonus_malus END AS bonus_malus,
        veh_brand, veh_gas,
        CASE WHEN isfinite(density) THEN density END AS density,
        region_code
    FROM policies
)
