-- All rows of the four labelled tables, tagged with their table.
SELECT 'env_indoor' AS SOURCE_TABLE, ROW_ID, ENV_LABEL, STIME, WIFI_CONNECTED, STYPE, TYPE, SOURCE, BATT_CHARGE, ACTIVITY_STATE, LAG_ACTIVITY, LEAD_ACTIVITY, LEVEL, QUAL, GPS_DELAY, DISTANCE, SPEED, LIGHT, MAGNET_X, MAGNET_Y, MAGNET_Z, PROXIMITY, ACTIVITY_CONFID, LAG_LTIME, LEAD_LTIME, ACCURACY, LAG_SPEED, LEAD_SPEED FROM env_indoor
UNION ALL SELECT 'env_outdoor', ROW_ID, ENV_LABEL, STIME, WIFI_CONNECTED, STYPE, TYPE, SOURCE, BATT_CHARGE, ACTIVITY_STATE, LAG_ACTIVITY, LEAD_ACTIVITY, LEVEL, QUAL, GPS_DELAY, DISTANCE, SPEED, LIGHT, MAGNET_X, MAGNET_Y, MAGNET_Z, PROXIMITY, ACTIVITY_CONFID, LAG_LTIME, LEAD_LTIME, ACCURACY, LAG_SPEED, LEAD_SPEED FROM env_outdoor
UNION ALL SELECT 'geo_labeled', ROW_ID, ENV_LABEL, STIME, WIFI_CONNECTED, STYPE, TYPE, SOURCE, BATT_CHARGE, ACTIVITY_STATE, LAG_ACTIVITY, LEAD_ACTIVITY, LEVEL, QUAL, GPS_DELAY, DISTANCE, SPEED, LIGHT, MAGNET_X, MAGNET_Y, MAGNET_Z, PROXIMITY, ACTIVITY_CONFID, LAG_LTIME, LEAD_LTIME, ACCURACY, LAG_SPEED, LEAD_SPEED FROM geo_labeled
UNION ALL SELECT 'man_labeled', ROW_ID, ENV_LABEL, STIME, WIFI_CONNECTED, STYPE, TYPE, SOURCE, BATT_CHARGE, ACTIVITY_STATE, LAG_ACTIVITY, LEAD_ACTIVITY, LEVEL, QUAL, GPS_DELAY, DISTANCE, SPEED, LIGHT, MAGNET_X, MAGNET_Y, MAGNET_Z, PROXIMITY, ACTIVITY_CONFID, LAG_LTIME, LEAD_LTIME, ACCURACY, LAG_SPEED, LEAD_SPEED FROM man_labeled
