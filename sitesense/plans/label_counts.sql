-- Examples per exact label, smallest count first.
SELECT ENV_LABEL, count(*) AS ROWS FROM {{_labelled_union}} q
GROUP BY ENV_LABEL ORDER BY ROWS ASC, ENV_LABEL ASC NULLS FIRST
