-- States recorded earlier than the preceding state of their file.
WITH s AS (
  SELECT ID, ID_FILE, CAST(round(STIME / 1e3) AS BIGINT) AS STIME_SEC,
         lag(CAST(round(STIME / 1e3) AS BIGINT)) OVER (PARTITION BY ID_FILE ORDER BY ID) AS PREV_STIME_SEC
  FROM qd_state
)
SELECT ID, ID_FILE, STIME_SEC, PREV_STIME_SEC, STIME_SEC - PREV_STIME_SEC AS STEP
FROM s WHERE STIME_SEC < PREV_STIME_SEC
