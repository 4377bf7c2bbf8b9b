-- Lower median and value count of the ten median columns over all labelled rows.
WITH f AS {{_training_shared}},
v AS (
  SELECT 'DISTANCE' AS FEATURE, CAST(DISTANCE AS DOUBLE) AS x FROM f
  UNION ALL SELECT 'GPS_DELAY', CAST(GPS_DELAY AS DOUBLE) FROM f
  UNION ALL SELECT 'LEVEL_MW', LEVEL_MW FROM f
  UNION ALL SELECT 'LIGHT', LIGHT FROM f
  UNION ALL SELECT 'MAGNET_X', MAGNET_X FROM f
  UNION ALL SELECT 'MAGNET_Y', MAGNET_Y FROM f
  UNION ALL SELECT 'MAGNET_Z', MAGNET_Z FROM f
  UNION ALL SELECT 'PROXIMITY', PROXIMITY FROM f
  UNION ALL SELECT 'QUAL', CAST(QUAL AS DOUBLE) FROM f
  UNION ALL SELECT 'SPEED', SPEED FROM f
),
names(FEATURE) AS (VALUES ('DISTANCE'), ('GPS_DELAY'), ('LEVEL_MW'), ('LIGHT'), ('MAGNET_X'), ('MAGNET_Y'),
                          ('MAGNET_Z'), ('PROXIMITY'), ('QUAL'), ('SPEED')),
m AS (SELECT FEATURE, quantile_disc(x, 0.5) AS MEDIAN, count(x) AS n FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY FEATURE)
SELECT names.FEATURE, coalesce(m.MEDIAN, -1e0) AS MEDIAN, CAST(coalesce(m.n, 0) AS BIGINT) AS "VALUES"
FROM names LEFT JOIN m ON m.FEATURE = names.FEATURE
