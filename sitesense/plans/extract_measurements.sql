-- Measurement table: registered states with a valid fix, left-matched to
-- the primary cell, Wi-Fi, sensor and battery rows.
SELECT s.ID_FILE, s.ID AS ID_STATE, s.DAY, s.MONTH, s.YEAR, s.STIME, s.STYPE,
       s.ACTIVITY_STATE, s.ACTIVITY_CONFID,
       CAST(round(s.STIME / 1e3) AS BIGINT) AS STIME_SEC,
       g.LTIME, g.SOURCE, g.SPEED, g.ACCURACY, g.LON, g.LAT,
       CAST(round(g.LTIME / 1e3) AS BIGINT) AS LTIME_SEC,
       c.TYPE, c.LEVEL, c.QUAL, c.SLOT,
       w.ID_STATE AS WIFI_CONNECTED,
       n.LIGHT,
       CASE WHEN abs(n.MAGNET_X) < 1e5 THEN n.MAGNET_X END AS MAGNET_X,
       CASE WHEN abs(n.MAGNET_Y) < 1e5 THEN n.MAGNET_Y END AS MAGNET_Y,
       CASE WHEN abs(n.MAGNET_Z) < 1e5 THEN n.MAGNET_Z END AS MAGNET_Z,
       n.PROXIMITY, b.BATT_CHARGE,
       CAST(CASE WHEN w.ID_STATE IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS WIFI_CONNECTED_INT
FROM qd_state s
JOIN qd_state_gps g
  ON g.ID_FILE = s.ID_FILE AND g.ID_STATE = s.ID
 AND g.LAT BETWEEN -90 AND 90 AND g.LON BETWEEN -180 AND 180
LEFT JOIN qd_state_cell c ON c.ID_FILE = s.ID_FILE AND c.ID_STATE = s.ID AND c.SLOT = 0
LEFT JOIN qd_state_wifi w ON w.ID_FILE = s.ID_FILE AND w.ID_STATE = s.ID
LEFT JOIN qd_state_sens n ON n.ID_FILE = s.ID_FILE AND n.ID_STATE = s.ID
LEFT JOIN qd_state_batt b ON b.ID_FILE = s.ID_FILE AND b.ID_STATE = s.ID
WHERE s.ID_FILE IN (SELECT ID_FILE FROM qb_file)
