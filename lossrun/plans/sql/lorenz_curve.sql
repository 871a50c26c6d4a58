WITH points AS (
    SELECT model_name, score, count(*) AS n, sum(has_claim) AS claimants, sum(exposure) AS years,
        sum(has_claim * exposure) AS claim_years
    FROM {{priced_policies}} UNPIVOT (score FOR model_name IN (freq_glm, freq_boosted))
    WHERE exposure IS NOT NULL
    GROUP BY model_name, score
)
SELECT model_name, score,
    sum(n) OVER so_far / sum(n) OVER whole AS cum_policy_share,
    coalesce(sum(claimants) OVER so_far / nullif(sum(claimants) OVER whole, 0), 0)
        AS cum_claimant_share,
    sum(years) OVER so_far / sum(years) OVER whole AS cum_exposure_share,
    coalesce(sum(claim_years) OVER so_far / nullif(sum(claim_years) OVER whole, 0), 0)
        AS cum_claim_exposure_share
FROM points
WINDOW whole AS (PARTITION BY model_name), so_far AS (PARTITION BY model_name ORDER BY score)
