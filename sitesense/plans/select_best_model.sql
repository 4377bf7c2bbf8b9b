-- Models ranked by hold-out label AUC, ties by model name.
WITH m AS {{holdout_metrics}}
SELECT MODEL, 'AUC' AS METRIC, AUC AS METRIC_VALUE,
       CAST(row_number() OVER (ORDER BY AUC DESC, MODEL ASC) AS INTEGER) AS RANK,
       row_number() OVER (ORDER BY AUC DESC, MODEL ASC) = 1 AS SELECTED
FROM m
