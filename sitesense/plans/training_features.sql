-- Training inputs of every labelled row, medians over all of them.
WITH f AS {{_training_shared}},
m AS {{_training_medians}}
SELECT ROW_ID,
       Y,
       coalesce(CASE WHEN isnan(ACCURACY) THEN NULL ELSE ACCURACY END, -1) AS ACCURACY,
       coalesce(ACTIVITY_CONFID, -1) AS ACTIVITY_CONFID,
       ACTIVITY_STATE_CAT,
       BATT_CHARGE_CAT,
       coalesce(CASE WHEN isnan(CAST(DISTANCE AS DOUBLE)) THEN NULL ELSE CAST(DISTANCE AS DOUBLE) END, (SELECT MEDIAN FROM m WHERE FEATURE = 'DISTANCE')) AS DISTANCE_IMPUTE,
       coalesce(CASE WHEN isnan(CAST(GPS_DELAY AS DOUBLE)) THEN NULL ELSE CAST(GPS_DELAY AS DOUBLE) END, (SELECT MEDIAN FROM m WHERE FEATURE = 'GPS_DELAY')) AS GPS_DELAY_IMPUTE,
       LAG_ACTIVITY_CAT,
       coalesce(CAST(LAG_LTIME AS BIGINT), -1) AS LAG_LTIME,
       coalesce(CASE WHEN isnan(LAG_SPEED) THEN NULL ELSE LAG_SPEED END, -1) AS LAG_SPEED,
       LEAD_ACTIVITY_CAT,
       coalesce(CAST(LEAD_LTIME AS BIGINT), -1) AS LEAD_LTIME,
       coalesce(CASE WHEN isnan(LEAD_SPEED) THEN NULL ELSE LEAD_SPEED END, -1) AS LEAD_SPEED,
       coalesce(CASE WHEN isnan(CAST(LEVEL_MW AS DOUBLE)) THEN NULL ELSE CAST(LEVEL_MW AS DOUBLE) END, (SELECT MEDIAN FROM m WHERE FEATURE = 'LEVEL_MW')) AS LEVEL_MW_IMPUTE,
       coalesce(CASE WHEN isnan(CAST(LIGHT AS DOUBLE)) THEN NULL ELSE CAST(LIGHT AS DOUBLE) END, (SELECT MEDIAN FROM m WHERE FEATURE = 'LIGHT')) AS LIGHT_IMPUTE,
       coalesce(CASE WHEN isnan(CAST(MAGNET_X AS DOUBLE)) THEN NULL ELSE CAST(MAGNET_X AS DOUBLE) END, (SELECT MEDIAN FROM m WHERE FEATURE = 'MAGNET_X')) AS MAGNET_X_IMPUTE,
       coalesce(CASE WHEN isnan(CAST(MAGNET_Y AS DOUBLE)) THEN NULL ELSE CAST(MAGNET_Y AS DOUBLE) END, (SELECT MEDIAN FROM m WHERE FEATURE = 'MAGNET_Y')) AS MAGNET_Y_IMPUTE,
       coalesce(CASE WHEN isnan(CAST(MAGNET_Z AS DOUBLE)) THEN NULL ELSE CAST(MAGNET_Z AS DOUBLE) END, (SELECT MEDIAN FROM m WHERE FEATURE = 'MAGNET_Z')) AS MAGNET_Z_IMPUTE,
       coalesce(CASE WHEN isnan(CAST(PROXIMITY AS DOUBLE)) THEN NULL ELSE CAST(PROXIMITY AS DOUBLE) END, (SELECT MEDIAN FROM m WHERE FEATURE = 'PROXIMITY')) AS PROXIMITY_IMPUTE,
       coalesce(CASE WHEN isnan(CAST(QUAL AS DOUBLE)) THEN NULL ELSE CAST(QUAL AS DOUBLE) END, (SELECT MEDIAN FROM m WHERE FEATURE = 'QUAL')) AS QUAL_IMPUTE,
       SOURCE_CAT,
       coalesce(CASE WHEN isnan(CAST(SPEED AS DOUBLE)) THEN NULL ELSE CAST(SPEED AS DOUBLE) END, (SELECT MEDIAN FROM m WHERE FEATURE = 'SPEED')) AS SPEED_IMPUTE,
       STYPE_CAT,
       TIME_DAY_CAT,
       TYPE_CAT,
       coalesce(WEEKEND, -1) AS WEEKEND,
       coalesce(WIFI_CONNECTED_INT, -1) AS WIFI_CONNECTED_INT
FROM f
