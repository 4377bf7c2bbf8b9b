-- Rows per band of the clamped fix delay, every band listed.
WITH b AS (
  SELECT CASE WHEN GPS_DELAY IS NULL THEN 'NULL' WHEN GPS_DELAY = -32000 THEN 'CLAMPED'
              WHEN GPS_DELAY < 0 THEN 'NEGATIVE' WHEN GPS_DELAY <= 60 THEN '0-60'
              WHEN GPS_DELAY <= 180 THEN '61-180' WHEN GPS_DELAY <= 3600 THEN '181-3600'
              ELSE '3601-32000' END AS BUCKET
  FROM {{sequence_features}} q
),
names(BUCKET) AS (VALUES ('NULL'), ('CLAMPED'), ('NEGATIVE'), ('0-60'), ('61-180'), ('181-3600'), ('3601-32000')),
c AS (SELECT n.BUCKET, CAST(count(b.BUCKET) AS BIGINT) AS ROWS FROM names n LEFT JOIN b ON b.BUCKET = n.BUCKET GROUP BY n.BUCKET)
SELECT BUCKET, ROWS, ROWS / sum(ROWS) OVER () AS SHARE FROM c
