-- Each logged score with a probability in [0, 1] once, with its month, bin and lane.
SELECT *, date_trunc('month', scored_at)::DATE AS month_start,
    least(floor(10 * y_prob), 9)::INTEGER AS bin_no,
    CASE WHEN y_prob < 0.1e0 THEN 'auto-settle' WHEN y_prob < 0.4e0 THEN 'review'
        ELSE 'investigate' END AS lane
FROM (SELECT DISTINCT * FROM model_scores WHERE isfinite(y_prob) AND y_prob BETWEEN 0 AND 1)
