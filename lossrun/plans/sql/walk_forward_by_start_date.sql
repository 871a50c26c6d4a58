WITH blocks AS (
    SELECT start_date, coalesce(claim_nb > 0, false)::INTEGER AS has_claim, 1 + least(
        (row_number() OVER (ORDER BY start_date, id_pol) - 1) // nullif(count(*) OVER () // 4, 0), 3
    ) AS block_no
    FROM policies
    WHERE start_date IS NOT NULL
)
SELECT fold, count(*) FILTER (block_no <= fold) AS n_train,
    count(*) FILTER (block_no > fold) AS n_test,
    max(start_date) FILTER (block_no <= fold) AS train_end,
    min(start_date) FILTER (block_no > fold) AS test_start,
    max(start_date) FILTER (block_no > fold) AS test_end,
    avg(has_claim) FILTER (block_no <= fold) AS train_rate,
    avg(has_claim) FILTER (block_no > fold) AS test_rate
FROM (VALUES (1), (2), (3)) folds (fold) LEFT JOIN blocks ON block_no <= fold + 1
GROUP BY fold
