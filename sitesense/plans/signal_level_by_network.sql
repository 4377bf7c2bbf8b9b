-- Primary-cell signal level per network type.
SELECT CASE WHEN TYPE IN ('GSM','LTE','UNKNOWN','WCDMA') THEN TYPE ELSE 'UNKNOWN' END AS TYPE_CAT,
       count(*) AS ROWS, count(LEVEL) AS LEVEL_ROWS, avg(LEVEL) AS AVG_LEVEL_DBM,
       avg(pow(10e0, LEVEL / 10e0)) AS AVG_LEVEL_MW
FROM qd_state_cell WHERE SLOT = 0 GROUP BY 1
