-- Per-class and averaged precision, recall and F1 per model.
WITH k AS {{_holdout_counts}}
SELECT MODEL, '0' AS CLASS, P0 AS PRECISION, R0 AS RECALL, F0 AS F1, S0 AS SUPPORT FROM k
UNION ALL SELECT MODEL, '1', P1, R1, F1C, S1 FROM k
UNION ALL SELECT MODEL, 'macro avg', (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1C) / 2, N FROM k
UNION ALL SELECT MODEL, 'weighted avg', (S0 * P0 + S1 * P1) / N, (S0 * R0 + S1 * R1) / N, (S0 * F0 + S1 * F1C) / N, N FROM k
