-- The valid probabilities that also have a binary label.
SELECT * FROM {{valid_probabilities}} WHERE y_true IN (0, 1)
