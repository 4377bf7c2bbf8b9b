-- Per file: rows that get neighbour fix and activity features.
SELECT ID_FILE, count(*) AS ROWS, count(LAG_LTIME) AS LAG_FIX_ROWS, count(LEAD_LTIME) AS LEAD_FIX_ROWS,
       count(LAG_ACTIVITY) AS LAG_ACTIVITY_ROWS, count(LEAD_ACTIVITY) AS LEAD_ACTIVITY_ROWS,
       count(DISTANCE) AS MOVED_ROWS
FROM {{sequence_features}} q GROUP BY ID_FILE
