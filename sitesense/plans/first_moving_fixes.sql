-- Earliest 50 measurements that moved since their previous fresh fix.
SELECT ID_FILE, ID_STATE, STIME_SEC, LTIME_SEC, LAT, LON, LAG_LAT, LAG_LON, DISTANCE
FROM {{sequence_features}} q
WHERE DISTANCE > 0
ORDER BY STIME_SEC ASC NULLS LAST, LTIME_SEC ASC NULLS LAST, ID_FILE ASC NULLS LAST,
         ID_STATE ASC NULLS LAST
LIMIT 50
