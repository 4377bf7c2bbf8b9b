-- Exact ROC points of the outdoor score per model.
WITH s AS (SELECT MODEL, PROBABILITY[2] AS t, Y FROM holdout_scores),
g AS (SELECT MODEL, t, count(*) FILTER (WHERE Y = 1) AS p, count(*) FILTER (WHERE Y = 0) AS n FROM s GROUP BY ALL),
c AS (
  SELECT MODEL, t, sum(p) OVER w AS cp, sum(n) OVER w AS cn,
         sum(p) OVER (PARTITION BY MODEL) AS tp, sum(n) OVER (PARTITION BY MODEL) AS tn
  FROM g WINDOW w AS (PARTITION BY MODEL ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT DISTINCT MODEL, CAST(NULL AS DOUBLE) AS THRESHOLD, 0e0 AS FPR, 0e0 AS TPR FROM holdout_scores
UNION ALL
SELECT MODEL, t, CASE WHEN tn > 0 THEN cn / tn END, CASE WHEN tp > 0 THEN cp / tp END FROM c
