SELECT model_name, id_pol, count(*) OVER (PARTITION BY model_name, id_pol) AS n_scores,
    score_id, y_prob, lane
FROM {{valid_probabilities}}
QUALIFY row_number() OVER (
    PARTITION BY model_name, id_pol ORDER BY scored_at DESC, score_id DESC
) = 1
