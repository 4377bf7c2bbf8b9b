-- Scoring inputs of every extracted measurement, numeric NULL/NaN as -1.
WITH shared_input AS {{sequence_features}},
f AS {{_shared_features}}
SELECT ID_FILE, ID_STATE,
       coalesce(CASE WHEN isnan(ACCURACY) THEN NULL ELSE ACCURACY END, -1) AS ACCURACY,
       coalesce(ACTIVITY_CONFID, -1) AS ACTIVITY_CONFID, ACTIVITY_STATE_CAT, BATT_CHARGE_CAT,
       coalesce(DISTANCE, -1) AS DISTANCE, coalesce(GPS_DELAY, -1) AS GPS_DELAY, LAG_ACTIVITY_CAT,
       coalesce(LAG_LTIME, -1) AS LAG_LTIME,
       coalesce(CASE WHEN isnan(LAG_SPEED) THEN NULL ELSE LAG_SPEED END, -1) AS LAG_SPEED,
       LEAD_ACTIVITY_CAT, coalesce(LEAD_LTIME, -1) AS LEAD_LTIME,
       coalesce(CASE WHEN isnan(LEAD_SPEED) THEN NULL ELSE LEAD_SPEED END, -1) AS LEAD_SPEED,
       coalesce(CASE WHEN isnan(LEVEL_MW) THEN NULL ELSE LEVEL_MW END, -1) AS LEVEL_MW,
       coalesce(CASE WHEN isnan(LIGHT) THEN NULL ELSE LIGHT END, -1) AS LIGHT,
       coalesce(CASE WHEN isnan(MAGNET_X) THEN NULL ELSE MAGNET_X END, -1) AS MAGNET_X,
       coalesce(CASE WHEN isnan(MAGNET_Y) THEN NULL ELSE MAGNET_Y END, -1) AS MAGNET_Y,
       coalesce(CASE WHEN isnan(MAGNET_Z) THEN NULL ELSE MAGNET_Z END, -1) AS MAGNET_Z,
       coalesce(CASE WHEN isnan(PROXIMITY) THEN NULL ELSE PROXIMITY END, -1) AS PROXIMITY,
       coalesce(QUAL, -1) AS QUAL, SOURCE_CAT,
       coalesce(CASE WHEN isnan(SPEED) THEN NULL ELSE SPEED END, -1) AS SPEED,
       STYPE_CAT, TIME_DAY_CAT, TYPE_CAT, coalesce(WEEKEND, -1) AS WEEKEND,
       coalesce(WIFI_CONNECTED_INT, -1) AS WIFI_CONNECTED_INT
FROM f
