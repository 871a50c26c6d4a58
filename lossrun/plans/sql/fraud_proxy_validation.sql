WITH limits AS (
    SELECT quantile_cont(avg_severity, [0.9, 0.95, 0.975]) AS q FROM {{flagged_claimants}}
), judged AS (
    SELECT DISTINCT filing_id, is_fraud = 1 AS fraud,
        isfinite(claim_amount) AND claim_amount > q[3] AS high,
        isfinite(claim_amount) AND claim_amount > q[1]
            AND isfinite(bonus_malus) AND bonus_malus > 100 AS penalised,
        isfinite(claim_amount) AND claim_amount > q[2] AND isfinite(veh_age) AND veh_age < 2 AS fresh
    FROM claim_filings JOIN policies USING (id_pol) JOIN fraud_reviews USING (filing_id), limits
    WHERE is_fraud IN (0, 1)
), flags AS (
    SELECT fraud, unnest([1, 2, 3, 4]) AS rule_no,
        unnest([high, penalised, fresh, high OR penalised OR fresh]) IS TRUE AS flagged
    FROM judged
)
SELECT rule_name,
    count(*) FILTER (flagged AND fraud) AS tp, count(*) FILTER (flagged AND NOT fraud) AS fp,
    count(*) FILTER (NOT flagged AND fraud) AS fn, count(*) FILTER (NOT flagged AND NOT fraud) AS tn,
    tp / nullif(tp + fp, 0) AS alert_precision, tp / nullif(tp + fn, 0) AS alert_recall,
    5000 * tp - 150 * fp AS savings
FROM (VALUES (1, 'high_severity'), (2, 'penalised_driver'), (3, 'new_vehicle'), (4, 'any_rule'))
    rules (rule_no, rule_name)
LEFT JOIN flags USING (rule_no)
GROUP BY rule_name
