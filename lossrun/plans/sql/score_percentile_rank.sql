SELECT score_id, model_name, y_prob,
    100 * cume_dist() OVER (PARTITION BY model_name ORDER BY y_prob) AS portfolio_pct
FROM {{valid_probabilities}}
