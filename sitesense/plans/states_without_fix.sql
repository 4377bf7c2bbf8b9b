-- Registered states without a valid fix, with the reason.
SELECT s.ID AS ID_STATE, s.ID_FILE,
       CASE WHEN NOT EXISTS (SELECT 1 FROM qd_state_gps g WHERE g.ID_FILE = s.ID_FILE AND g.ID_STATE = s.ID)
            THEN 'NO_FIX' ELSE 'INVALID_POSITION' END AS REASON
FROM qd_state s
WHERE s.ID_FILE IN (SELECT ID_FILE FROM qb_file)
  AND NOT EXISTS (SELECT 1 FROM qd_state_gps g WHERE g.ID_FILE = s.ID_FILE AND g.ID_STATE = s.ID
                  AND g.LAT BETWEEN -90 AND 90 AND g.LON BETWEEN -180 AND 180)
