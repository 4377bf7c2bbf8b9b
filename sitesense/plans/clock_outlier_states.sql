-- States with a missing or implausible clock.
SELECT ID, ID_FILE, STIME,
       CASE WHEN STIME IS NULL THEN 'NULL_TIME' WHEN STIME < 1262304000000 THEN 'TOO_EARLY' ELSE 'TOO_LATE' END AS REASON
FROM qd_state
WHERE STIME IS NULL OR STIME < 1262304000000 OR STIME > 2147483647000
