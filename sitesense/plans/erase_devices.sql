WITH device AS (
  SELECT f.DEVICE_ID FROM qb_file f JOIN qd_state s USING (ID_FILE)
  GROUP BY f.DEVICE_ID ORDER BY count(*) DESC, f.DEVICE_ID LIMIT 1),
files AS (SELECT ID_FILE FROM qb_file WHERE DEVICE_ID IN (FROM device)),
examples AS (SELECT ROW_ID FROM label_origin WHERE ID_FILE IN (FROM files)),
judged AS (
  SELECT 'qb_file' AS TABLE_NAME, ID_FILE IN (FROM files) AS erased FROM qb_file
  UNION ALL SELECT 'qd_state', ID_FILE IN (FROM files) FROM qd_state
  UNION ALL SELECT 'qd_state_gps', ID_FILE IN (FROM files) FROM qd_state_gps
  UNION ALL SELECT 'qd_state_cell', ID_FILE IN (FROM files) FROM qd_state_cell
  UNION ALL SELECT 'qd_state_wifi', ID_FILE IN (FROM files) FROM qd_state_wifi
  UNION ALL SELECT 'qd_state_sens', ID_FILE IN (FROM files) FROM qd_state_sens
  UNION ALL SELECT 'qd_state_batt', ID_FILE IN (FROM files) FROM qd_state_batt
  UNION ALL SELECT 'label_origin', ID_FILE IN (FROM files) FROM label_origin
  UNION ALL SELECT 'env_indoor', ROW_ID IN (FROM examples) FROM env_indoor
  UNION ALL SELECT 'env_outdoor', ROW_ID IN (FROM examples) FROM env_outdoor
  UNION ALL SELECT 'geo_labeled', ROW_ID IN (FROM examples) FROM geo_labeled
  UNION ALL SELECT 'man_labeled', ROW_ID IN (FROM examples) FROM man_labeled
  UNION ALL SELECT 'holdout_scores', ROW_ID IN (FROM examples) FROM holdout_scores)
SELECT TABLE_NAME, count(*) AS ROWS, count(*) FILTER (erased) AS ERASED_ROWS FROM judged GROUP BY ALL
