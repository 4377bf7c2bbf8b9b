-- Per labelled table: NULL and unreadable time texts.
SELECT SOURCE_TABLE AS TABLE_NAME, count(*) AS ROWS, count(*) FILTER (WHERE STIME IS NULL) AS NULL_TIMES,
       count(*) FILTER (WHERE STIME IS NOT NULL AND TS IS NULL) AS UNPARSEABLE_TIMES
FROM {{_labelled_examples}} q GROUP BY SOURCE_TABLE
