-- Raw table fields against the fields the extraction reads.
WITH expected(TABLE_NAME, FIELD_NAME, EXPECTED_TYPE) AS (VALUES
  ('qb_file', 'ID_FILE', 'bigint'),
  ('qd_state', 'ID', 'bigint'),
  ('qd_state', 'ID_FILE', 'bigint'),
  ('qd_state', 'DAY', 'int'),
  ('qd_state', 'MONTH', 'int'),
  ('qd_state', 'YEAR', 'int'),
  ('qd_state', 'STIME', 'bigint'),
  ('qd_state', 'STYPE', 'string'),
  ('qd_state', 'ACTIVITY_STATE', 'string'),
  ('qd_state', 'ACTIVITY_CONFID', 'int'),
  ('qd_state_gps', 'ID_STATE', 'bigint'),
  ('qd_state_gps', 'ID_FILE', 'bigint'),
  ('qd_state_gps', 'LTIME', 'bigint'),
  ('qd_state_gps', 'SOURCE', 'string'),
  ('qd_state_gps', 'SPEED', 'double'),
  ('qd_state_gps', 'ACCURACY', 'double'),
  ('qd_state_gps', 'LON', 'double'),
  ('qd_state_gps', 'LAT', 'double'),
  ('qd_state_cell', 'ID_STATE', 'bigint'),
  ('qd_state_cell', 'ID_FILE', 'bigint'),
  ('qd_state_cell', 'TYPE', 'string'),
  ('qd_state_cell', 'LEVEL', 'int'),
  ('qd_state_cell', 'QUAL', 'int'),
  ('qd_state_cell', 'SLOT', 'int'),
  ('qd_state_wifi', 'ID_STATE', 'bigint'),
  ('qd_state_wifi', 'ID_FILE', 'bigint'),
  ('qd_state_sens', 'ID_STATE', 'bigint'),
  ('qd_state_sens', 'ID_FILE', 'bigint'),
  ('qd_state_sens', 'LIGHT', 'double'),
  ('qd_state_sens', 'MAGNET_X', 'double'),
  ('qd_state_sens', 'MAGNET_Y', 'double'),
  ('qd_state_sens', 'MAGNET_Z', 'double'),
  ('qd_state_sens', 'PROXIMITY', 'double'),
  ('qd_state_batt', 'ID_STATE', 'bigint'),
  ('qd_state_batt', 'ID_FILE', 'bigint'),
  ('qd_state_batt', 'BATT_CHARGE', 'string')
),
actual AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
              WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
              ELSE lower(data_type) END AS t
  FROM information_schema.columns
),
r AS (
  SELECT e.TABLE_NAME, e.FIELD_NAME, e.EXPECTED_TYPE, a.t AS ACTUAL_TYPE,
         CASE WHEN a.t IS NULL THEN 'MISSING' WHEN a.t = e.EXPECTED_TYPE THEN 'OK' ELSE 'TYPE_CHANGED' END AS STATUS
  FROM expected e LEFT JOIN actual a ON a.table_name = e.TABLE_NAME AND a.column_name = e.FIELD_NAME
)
SELECT *, bool_and(STATUS = 'OK') OVER () AS PASSED FROM r
