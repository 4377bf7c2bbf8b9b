-- Per file: states, time range, registration and states with a valid fix.
SELECT s.ID_FILE, count(*) AS STATES,
       min(CAST(round(s.STIME / 1e3) AS BIGINT)) AS MIN_STIME_SEC,
       max(CAST(round(s.STIME / 1e3) AS BIGINT)) AS MAX_STIME_SEC,
       s.ID_FILE IN (SELECT ID_FILE FROM qb_file) AS REGISTERED,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM qd_state_gps g WHERE g.ID_FILE = s.ID_FILE AND g.ID_STATE = s.ID
                                      AND g.LAT BETWEEN -90 AND 90 AND g.LON BETWEEN -180 AND 180)) AS VALID_FIX_STATES
FROM qd_state s GROUP BY s.ID_FILE
