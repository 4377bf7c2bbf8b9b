-- Mean outdoor score against observed outdoor rate per model and score tenth.
SELECT MODEL, CAST(least(floor(PROBABILITY[2] * 10), 9) AS INTEGER) AS BIN, count(*) AS ROWS,
       avg(PROBABILITY[2]) AS MEAN_SCORE, avg(CAST(Y AS DOUBLE)) AS OUTDOOR_RATE,
       avg(PROBABILITY[2]) - avg(CAST(Y AS DOUBLE)) AS GAP
FROM holdout_scores GROUP BY ALL
