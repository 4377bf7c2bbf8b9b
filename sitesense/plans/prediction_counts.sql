-- Scored rows per model and predicted class.
SELECT MODEL, PREDICTION, count(*) AS ROWS FROM holdout_scores GROUP BY ALL
