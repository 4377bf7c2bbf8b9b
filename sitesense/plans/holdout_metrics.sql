-- Hold-out metrics per model.
SELECT MODEL, (TP + TN) / N AS ACCURACY, (S0 * F0 + S1 * F1C) / N AS F1,
       (S0 * P0 + S1 * P1) / N AS WEIGHTED_PRECISION, (S0 * R0 + S1 * R1) / N AS WEIGHTED_RECALL,
       (R1 + R0) / 2 AS AUC, N AS ROWS
FROM {{_holdout_counts}} q
