-- Child rows that point at no existing state.
SELECT 'qd_state_gps' AS TABLE_NAME, count(*) AS ROWS,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM qd_state s WHERE s.ID = c.ID_STATE AND s.ID_FILE = c.ID_FILE)) AS ORPHAN_ROWS
FROM qd_state_gps c
UNION ALL
SELECT 'qd_state_cell' AS TABLE_NAME, count(*) AS ROWS,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM qd_state s WHERE s.ID = c.ID_STATE AND s.ID_FILE = c.ID_FILE)) AS ORPHAN_ROWS
FROM qd_state_cell c
UNION ALL
SELECT 'qd_state_wifi' AS TABLE_NAME, count(*) AS ROWS,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM qd_state s WHERE s.ID = c.ID_STATE AND s.ID_FILE = c.ID_FILE)) AS ORPHAN_ROWS
FROM qd_state_wifi c
UNION ALL
SELECT 'qd_state_sens' AS TABLE_NAME, count(*) AS ROWS,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM qd_state s WHERE s.ID = c.ID_STATE AND s.ID_FILE = c.ID_FILE)) AS ORPHAN_ROWS
FROM qd_state_sens c
UNION ALL
SELECT 'qd_state_batt' AS TABLE_NAME, count(*) AS ROWS,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM qd_state s WHERE s.ID = c.ID_STATE AND s.ID_FILE = c.ID_FILE)) AS ORPHAN_ROWS
FROM qd_state_batt c
