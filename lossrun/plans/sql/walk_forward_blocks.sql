SELECT id_pol, block_no,
    CASE WHEN block_no <= 1 THEN 'train' WHEN block_no = 2 THEN 'test' ELSE 'unused' END
        AS fold1_role,
    CASE WHEN block_no <= 2 THEN 'train' WHEN block_no = 3 THEN 'test' ELSE 'unused' END
        AS fold2_role,
    CASE WHEN block_no <= 3 THEN 'train' ELSE 'test' END AS fold3_role
FROM (
    SELECT id_pol, (1 + least(
        (row_number() OVER (ORDER BY id_pol) - 1) // nullif(count(*) OVER () // 4, 0), 3
    ))::INTEGER AS block_no
    FROM policies
)
