-- The stored field list of the measurement table.
SELECT CAST(POSITION AS INTEGER) AS POSITION, FIELD_NAME, FIELD_TYPE FROM (VALUES
  (1, 'ID_FILE', 'bigint'), (2, 'ID_STATE', 'bigint'), (3, 'DAY', 'int'), (4, 'MONTH', 'int'),
  (5, 'YEAR', 'int'), (6, 'STIME', 'bigint'), (7, 'STYPE', 'string'), (8, 'ACTIVITY_STATE', 'string'),
  (9, 'ACTIVITY_CONFID', 'int'), (10, 'STIME_SEC', 'bigint'), (11, 'LTIME', 'bigint'),
  (12, 'SOURCE', 'string'), (13, 'SPEED', 'double'), (14, 'ACCURACY', 'double'), (15, 'LON', 'double'),
  (16, 'LAT', 'double'), (17, 'LTIME_SEC', 'bigint'), (18, 'TYPE', 'string'), (19, 'LEVEL', 'int'),
  (20, 'QUAL', 'int'), (21, 'SLOT', 'int'), (22, 'WIFI_CONNECTED', 'bigint'), (23, 'LIGHT', 'double'),
  (24, 'MAGNET_X', 'double'), (25, 'MAGNET_Y', 'double'), (26, 'MAGNET_Z', 'double'),
  (27, 'PROXIMITY', 'double'), (28, 'BATT_CHARGE', 'string'), (29, 'WIFI_CONNECTED_INT', 'int')
) t(POSITION, FIELD_NAME, FIELD_TYPE)
