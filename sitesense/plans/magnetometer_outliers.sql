-- Magnetometer sentinels per axis.
SELECT AXIS, count(*) AS ROWS, count(*) FILTER (WHERE v IS NULL) AS NULL_ROWS,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT abs(v) < 1e5) AS OUTLIER_ROWS,
       count(*) FILTER (WHERE abs(v) < 1e5) AS KEPT_ROWS
FROM (SELECT 'MAGNET_X' AS AXIS, MAGNET_X AS v FROM qd_state_sens
      UNION ALL SELECT 'MAGNET_Y', MAGNET_Y FROM qd_state_sens
      UNION ALL SELECT 'MAGNET_Z', MAGNET_Z FROM qd_state_sens) t
GROUP BY AXIS
