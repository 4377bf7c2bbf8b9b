-- Confusion counts per model.
SELECT MODEL, TN, FP, FN, TP FROM {{_holdout_counts}} q
