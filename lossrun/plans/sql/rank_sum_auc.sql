-- The AUC of each "bucket" of the table "cases", from the rank sum of its positives.
SELECT bucket, count(*) AS n_scores, sum(y_true)::BIGINT AS n_positives,
    (sum(y_true * mid_rank) - n_positives * (n_positives + 1) / 2)
    / nullif(n_positives * (n_scores - n_positives), 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY bucket ORDER BY y_prob)
        + (count(*) OVER (PARTITION BY bucket, y_prob) - 1) / 2 AS mid_rank
    FROM cases
)
GROUP BY bucket
