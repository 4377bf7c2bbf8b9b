WITH judged AS (
  SELECT 'qb_file' AS TABLE_NAME, false AS no_file, false AS no_state, false AS bad_position,
         row_number() OVER (PARTITION BY t) AS copy FROM qb_file t
  UNION ALL
  SELECT 'qd_state', ID_FILE NOT IN (SELECT ID_FILE FROM qb_file), false, false,
         row_number() OVER (PARTITION BY t) FROM qd_state t
  UNION ALL
  SELECT 'qd_state_gps', ID_FILE NOT IN (SELECT ID_FILE FROM qb_file),
         NOT EXISTS (SELECT 1 FROM qd_state s WHERE s.ID_FILE = t.ID_FILE AND s.ID = t.ID_STATE),
         NOT coalesce(LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180, false),
         row_number() OVER (PARTITION BY t) FROM qd_state_gps t
  UNION ALL
  SELECT 'qd_state_cell', ID_FILE NOT IN (SELECT ID_FILE FROM qb_file),
         NOT EXISTS (SELECT 1 FROM qd_state s WHERE s.ID_FILE = t.ID_FILE AND s.ID = t.ID_STATE),
         false, row_number() OVER (PARTITION BY t) FROM qd_state_cell t
  UNION ALL
  SELECT 'qd_state_wifi', ID_FILE NOT IN (SELECT ID_FILE FROM qb_file),
         NOT EXISTS (SELECT 1 FROM qd_state s WHERE s.ID_FILE = t.ID_FILE AND s.ID = t.ID_STATE),
         false, row_number() OVER (PARTITION BY t) FROM qd_state_wifi t
  UNION ALL
  SELECT 'qd_state_sens', ID_FILE NOT IN (SELECT ID_FILE FROM qb_file),
         NOT EXISTS (SELECT 1 FROM qd_state s WHERE s.ID_FILE = t.ID_FILE AND s.ID = t.ID_STATE),
         false, row_number() OVER (PARTITION BY t) FROM qd_state_sens t
  UNION ALL
  SELECT 'qd_state_batt', ID_FILE NOT IN (SELECT ID_FILE FROM qb_file),
         NOT EXISTS (SELECT 1 FROM qd_state s WHERE s.ID_FILE = t.ID_FILE AND s.ID = t.ID_STATE),
         false, row_number() OVER (PARTITION BY t) FROM qd_state_batt t)
SELECT TABLE_NAME,
       CASE WHEN no_file THEN 'NO_FILE' WHEN no_state THEN 'NO_STATE' WHEN bad_position THEN 'BAD_POSITION'
            WHEN copy > 1 THEN 'REPEATED' ELSE 'KEPT' END AS OUTCOME,
       count(*) AS ROWS
FROM judged GROUP BY ALL
