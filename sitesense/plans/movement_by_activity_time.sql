-- Measurements and distance moved per activity and Berlin time of day.
WITH s AS (
  SELECT CASE WHEN ACTIVITY_STATE IN ('IN_VEHICLE','ON_BICYCLE','ON_FOOT','STILL','TILTING','WALKING','UNKNOWN')
              THEN ACTIVITY_STATE ELSE 'UNKNOWN' END AS ACTIVITY_STATE_CAT,
         CASE WHEN STIME_SEC IS NULL THEN 'UNKNOWN'
              WHEN hour(timezone('Europe/Berlin', to_timestamp(STIME_SEC))) BETWEEN 6 AND 11 THEN 'MORNING'
              WHEN hour(timezone('Europe/Berlin', to_timestamp(STIME_SEC))) BETWEEN 12 AND 17 THEN 'AFTERNOON'
              ELSE 'NIGHT' END AS TIME_DAY,
         DISTANCE
  FROM {{sequence_features}} q
)
SELECT ACTIVITY_STATE_CAT, TIME_DAY, count(*) AS ROWS, count(DISTANCE) AS MOVED_ROWS,
       CAST(coalesce(sum(DISTANCE), 0) AS BIGINT) AS TOTAL_DISTANCE,
       CASE WHEN count(DISTANCE) > 0 THEN coalesce(sum(DISTANCE), 0) / count(DISTANCE) END AS AVG_DISTANCE
FROM s GROUP BY ACTIVITY_STATE_CAT, TIME_DAY
