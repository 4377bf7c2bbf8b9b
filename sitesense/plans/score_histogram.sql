-- Rows per model, true class and outdoor-score tenth, all bins listed.
WITH b AS (SELECT MODEL, Y, CAST(least(floor(PROBABILITY[2] * 10), 9) AS INTEGER) AS BIN FROM holdout_scores),
grid AS (SELECT DISTINCT MODEL, Y, CAST(r.range AS INTEGER) AS BIN FROM holdout_scores, range(10) r)
SELECT g.MODEL, g.Y, g.BIN, count(b.BIN) AS ROWS
FROM grid g LEFT JOIN b ON b.MODEL = g.MODEL AND b.Y = g.Y AND b.BIN = g.BIN GROUP BY ALL
