-- Sampled rows per source table and binary label.
WITH c AS (SELECT SOURCE_TABLE, Y, count(*) AS ROWS FROM {{_labelled_examples}} q WHERE U_SAMPLE < RATE GROUP BY ALL)
SELECT SOURCE_TABLE, Y, ROWS, ROWS / sum(ROWS) OVER () AS SHARE FROM c
