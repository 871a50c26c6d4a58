WITH winners AS (
    SELECT * FROM policy_changes
    WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id_pol ORDER BY changed_at DESC, change_id DESC) = 1
), corrected AS (
    SELECT * FROM policies ANTI JOIN winners USING (id_pol)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE change_kind = 'upsert'
)
SELECT rebuilt.*, corrected.change_id AS last_change_id
FROM (WITH policies AS (SELECT * FROM corrected) SELECT * FROM {{analytical_table}}) rebuilt
JOIN corrected ON rebuilt.id_pol = corrected.id_pol
