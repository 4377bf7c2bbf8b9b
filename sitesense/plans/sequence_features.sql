-- Neighbour features with one plain window per file ordered by state id.
WITH e AS {{extract_measurements}},
n AS (
  SELECT e.*,
         lag(STIME_SEC) OVER w AS p_s, lag(LTIME_SEC) OVER w AS p_lt, lag(SPEED) OVER w AS p_speed,
         lag(LAT) OVER w AS p_lat, lag(LON) OVER w AS p_lon, lag(ACTIVITY_STATE) OVER w AS p_act,
         lead(STIME_SEC) OVER w AS n_s, lead(LTIME_SEC) OVER w AS n_lt, lead(SPEED) OVER w AS n_speed,
         lead(ACTIVITY_STATE) OVER w AS n_act
  FROM e WINDOW w AS (PARTITION BY ID_FILE ORDER BY ID_STATE)
),
g AS (
  SELECT n.*,
         (STIME_SEC - p_s BETWEEN 0 AND 900) AND (STIME_SEC - LTIME_SEC BETWEEN 0 AND 180)
           AND (p_s - p_lt BETWEEN 0 AND 180) AS prev_fix,
         (n_s - STIME_SEC BETWEEN 0 AND 960) AND (STIME_SEC - LTIME_SEC BETWEEN 0 AND 180)
           AND (n_s - n_lt BETWEEN 0 AND 180) AS next_fix
  FROM n
),
f AS (
  SELECT ID_FILE, ID_STATE, DAY, MONTH, YEAR, STIME, STYPE, ACTIVITY_STATE, ACTIVITY_CONFID,
         STIME_SEC, LTIME, SOURCE, SPEED, ACCURACY, LON, LAT, LTIME_SEC, TYPE, LEVEL, QUAL, SLOT,
         WIFI_CONNECTED, LIGHT, MAGNET_X, MAGNET_Y, MAGNET_Z, PROXIMITY, BATT_CHARGE,
         WIFI_CONNECTED_INT,
         CASE WHEN prev_fix THEN LTIME_SEC - p_lt END AS LAG_LTIME,
         CASE WHEN prev_fix THEN p_speed END AS LAG_SPEED,
         CASE WHEN prev_fix THEN p_lat END AS LAG_LAT,
         CASE WHEN prev_fix THEN p_lon END AS LAG_LON,
         CASE WHEN STIME_SEC - p_s < 900 THEN p_act END AS LAG_ACTIVITY,
         CASE WHEN next_fix THEN n_lt - LTIME_SEC END AS LEAD_LTIME,
         CASE WHEN next_fix THEN n_speed END AS LEAD_SPEED,
         CASE WHEN n_s - STIME_SEC < 900 THEN n_act END AS LEAD_ACTIVITY
  FROM g
),
h AS (
  SELECT f.*,
         sin(radians(LAT - LAG_LAT) / 2) * sin(radians(LAT - LAG_LAT) / 2)
           + cos(radians(LAG_LAT)) * cos(radians(LAT)) * sin(radians(LON - LAG_LON) / 2)
             * sin(radians(LON - LAG_LON) / 2) AS hav
  FROM f
)
SELECT * EXCLUDE (hav),
       CAST(floor(round(12742e0 * asin(sqrt(CASE WHEN hav > 1 THEN 1e0 ELSE hav END)), 3) * 1000)
            AS INTEGER) AS DISTANCE,
       CASE WHEN abs(STIME_SEC - LTIME_SEC) > 32000 THEN CAST(-32000 AS BIGINT)
            ELSE STIME_SEC - LTIME_SEC END AS GPS_DELAY
FROM h
