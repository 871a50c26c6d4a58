WITH points AS (
    SELECT model_name, score, unnest(['policies', 'exposure']) AS weighting,
        unnest([cum_policy_share, cum_exposure_share]) AS x,
        unnest([cum_claimant_share, cum_claim_exposure_share]) AS y
    FROM {{lorenz_curve}}
), segments AS (
    SELECT *, lag(x, 1, 0) OVER curve AS x0, lag(y, 1, 0) OVER curve AS y0
    FROM points
    WINDOW curve AS (PARTITION BY model_name, weighting ORDER BY score)
)
SELECT model_name, weighting, point_no::INTEGER AS point_no, point_no / 100 AS portfolio_share,
    sum((y - y0) * least(greatest((point_no / 100 - x0) / (x - x0), 0), 1)) AS claim_share
FROM segments, range(101) grid (point_no)
GROUP BY ALL
