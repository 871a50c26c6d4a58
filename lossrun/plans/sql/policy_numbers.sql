-- The ten numeric model features in long form.
SELECT id_pol, name, value
FROM (
    SELECT r.*, veh_age, driv_age, bonus_malus, exposure
    FROM {{clean_policies}} p JOIN {{risk_features}} r ON p.id_pol = r.id_pol
) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id_pol))))
