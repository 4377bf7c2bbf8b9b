-- Balanced sample by table and label rates, seed 2021.
SELECT ROW_ID, ENV_LABEL, TS AS STIME, WIFI_CONNECTED, STYPE, TYPE, SOURCE, BATT_CHARGE, ACTIVITY_STATE,
       LAG_ACTIVITY, LEAD_ACTIVITY, LEVEL, QUAL, GPS_DELAY, DISTANCE, SPEED, LIGHT, MAGNET_X, MAGNET_Y, MAGNET_Z,
       PROXIMITY, ACTIVITY_CONFID, LAG_LTIME, LEAD_LTIME, ACCURACY, LAG_SPEED, LEAD_SPEED,
       STIME_SEC, Y, WIFI_CONNECTED_INT
FROM {{_labelled_examples}} q WHERE U_SAMPLE < RATE
