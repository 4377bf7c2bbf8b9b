-- Confusion counts and per-class rates of each model.
WITH c AS (
  SELECT MODEL,
         count(*) FILTER (WHERE Y = 0 AND PREDICTION = 0) AS TN, count(*) FILTER (WHERE Y = 0 AND PREDICTION = 1) AS FP,
         count(*) FILTER (WHERE Y = 1 AND PREDICTION = 0) AS FN, count(*) FILTER (WHERE Y = 1 AND PREDICTION = 1) AS TP
  FROM holdout_scores GROUP BY MODEL
),
r AS (
  SELECT c.*, TN + FP AS S0, FN + TP AS S1, TN + FP + FN + TP AS N,
         CASE WHEN TN + FN = 0 THEN 0e0 ELSE TN / (TN + FN) END AS P0,
         CASE WHEN TN + FP = 0 THEN 0e0 ELSE TN / (TN + FP) END AS R0,
         CASE WHEN TP + FP = 0 THEN 0e0 ELSE TP / (TP + FP) END AS P1,
         CASE WHEN TP + FN = 0 THEN 0e0 ELSE TP / (TP + FN) END AS R1
  FROM c
)
SELECT r.*, CASE WHEN P0 + R0 = 0 THEN 0e0 ELSE 2 * P0 * R0 / (P0 + R0) END AS F0,
       CASE WHEN P1 + R1 = 0 THEN 0e0 ELSE 2 * P1 * R1 / (P1 + R1) END AS F1C
FROM r
