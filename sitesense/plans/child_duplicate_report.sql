-- Exact repeated rows and repeated keys per child table.
SELECT 'qd_state_gps' AS TABLE_NAME, (SELECT count(*) FROM qd_state_gps) AS ROWS,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM qd_state_gps)) AS DISTINCT_ROWS,
       (SELECT count(*) FROM qd_state_gps) - (SELECT count(*) FROM (SELECT DISTINCT * FROM qd_state_gps)) AS EXTRA_COPIES,
       (SELECT count(*) FROM (SELECT ID_FILE, ID_STATE FROM qd_state_gps GROUP BY ALL HAVING count(*) > 1)) AS REPEATED_KEYS
UNION ALL
SELECT 'qd_state_cell' AS TABLE_NAME, (SELECT count(*) FROM qd_state_cell) AS ROWS,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM qd_state_cell)) AS DISTINCT_ROWS,
       (SELECT count(*) FROM qd_state_cell) - (SELECT count(*) FROM (SELECT DISTINCT * FROM qd_state_cell)) AS EXTRA_COPIES,
       (SELECT count(*) FROM (SELECT ID_FILE, ID_STATE, SLOT FROM qd_state_cell GROUP BY ALL HAVING count(*) > 1)) AS REPEATED_KEYS
UNION ALL
SELECT 'qd_state_wifi' AS TABLE_NAME, (SELECT count(*) FROM qd_state_wifi) AS ROWS,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM qd_state_wifi)) AS DISTINCT_ROWS,
       (SELECT count(*) FROM qd_state_wifi) - (SELECT count(*) FROM (SELECT DISTINCT * FROM qd_state_wifi)) AS EXTRA_COPIES,
       (SELECT count(*) FROM (SELECT ID_FILE, ID_STATE FROM qd_state_wifi GROUP BY ALL HAVING count(*) > 1)) AS REPEATED_KEYS
UNION ALL
SELECT 'qd_state_sens' AS TABLE_NAME, (SELECT count(*) FROM qd_state_sens) AS ROWS,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM qd_state_sens)) AS DISTINCT_ROWS,
       (SELECT count(*) FROM qd_state_sens) - (SELECT count(*) FROM (SELECT DISTINCT * FROM qd_state_sens)) AS EXTRA_COPIES,
       (SELECT count(*) FROM (SELECT ID_FILE, ID_STATE FROM qd_state_sens GROUP BY ALL HAVING count(*) > 1)) AS REPEATED_KEYS
UNION ALL
SELECT 'qd_state_batt' AS TABLE_NAME, (SELECT count(*) FROM qd_state_batt) AS ROWS,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM qd_state_batt)) AS DISTINCT_ROWS,
       (SELECT count(*) FROM qd_state_batt) - (SELECT count(*) FROM (SELECT DISTINCT * FROM qd_state_batt)) AS EXTRA_COPIES,
       (SELECT count(*) FROM (SELECT ID_FILE, ID_STATE FROM qd_state_batt GROUP BY ALL HAVING count(*) > 1)) AS REPEATED_KEYS
