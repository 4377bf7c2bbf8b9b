-- Fixes with a missing or impossible position per location source.
SELECT SOURCE, count(*) AS ROWS,
       count(*) FILTER (WHERE NOT coalesce(LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180, false)) AS INVALID_ROWS,
       count(*) FILTER (WHERE NOT coalesce(LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180, false)) / count(*) AS INVALID_SHARE
FROM qd_state_gps GROUP BY SOURCE
