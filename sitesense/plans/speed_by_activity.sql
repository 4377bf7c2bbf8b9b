-- Speed statistics per reported activity, NaN speeds left out.
WITH s AS (
  SELECT CASE WHEN ACTIVITY_STATE IN ('IN_VEHICLE','ON_BICYCLE','ON_FOOT','STILL','TILTING','WALKING','UNKNOWN')
              THEN ACTIVITY_STATE ELSE 'UNKNOWN' END AS ACTIVITY_STATE_CAT,
         CASE WHEN NOT isnan(SPEED) THEN SPEED END AS SPEED
  FROM {{extract_measurements}} q
)
SELECT ACTIVITY_STATE_CAT, count(*) AS ROWS, count(SPEED) AS SPEED_ROWS, avg(SPEED) AS AVG_SPEED,
       max(SPEED) AS MAX_SPEED
FROM s GROUP BY ACTIVITY_STATE_CAT
