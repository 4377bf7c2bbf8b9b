-- Examples per source table and exact label.
SELECT SOURCE_TABLE, ENV_LABEL, count(*) AS ROWS FROM {{_labelled_union}} q GROUP BY ALL
