-- Train/test part of every labelled row, seed 42.
SELECT ROW_ID, SOURCE_TABLE, CASE WHEN U_SPLIT < 0.2e0 THEN 'test' ELSE 'train' END AS PART
FROM {{_labelled_examples}} q
