-- Distinct rows of geo_labeled.
SELECT DISTINCT ROW_ID, ENV_LABEL, STIME, WIFI_CONNECTED, STYPE, TYPE, SOURCE, BATT_CHARGE, ACTIVITY_STATE,
       LAG_ACTIVITY, LEAD_ACTIVITY, LEVEL, QUAL, GPS_DELAY, DISTANCE, SPEED, LIGHT, MAGNET_X, MAGNET_Y, MAGNET_Z,
       PROXIMITY, ACTIVITY_CONFID, LAG_LTIME, LEAD_LTIME, ACCURACY, LAG_SPEED, LEAD_SPEED
FROM geo_labeled
