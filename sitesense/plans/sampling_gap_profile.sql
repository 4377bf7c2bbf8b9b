-- Steps between consecutive states of a file, in bands.
WITH s AS (
  SELECT CAST(round(STIME / 1e3) AS BIGINT)
           - lag(CAST(round(STIME / 1e3) AS BIGINT)) OVER (PARTITION BY ID_FILE ORDER BY ID) AS d,
         row_number() OVER (PARTITION BY ID_FILE ORDER BY ID) AS rn
  FROM qd_state
),
b AS (
  SELECT CASE WHEN d IS NULL THEN 'NULL' WHEN d < 0 THEN 'NEGATIVE' WHEN d = 0 THEN '0'
              WHEN d <= 899 THEN '1-899' WHEN d = 900 THEN '900' WHEN d <= 959 THEN '901-959'
              WHEN d = 960 THEN '960' WHEN d <= 3600 THEN '961-3600' ELSE 'OVER_3600' END AS BUCKET
  FROM s WHERE rn > 1
),
names(BUCKET) AS (VALUES ('NULL'), ('NEGATIVE'), ('0'), ('1-899'), ('900'), ('901-959'), ('960'), ('961-3600'), ('OVER_3600'))
SELECT n.BUCKET, CAST(count(b.BUCKET) AS BIGINT) AS ROWS FROM names n LEFT JOIN b ON b.BUCKET = n.BUCKET GROUP BY n.BUCKET
