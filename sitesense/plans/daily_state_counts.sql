-- States per stored day and trigger type.
SELECT YEAR, MONTH, DAY,
       CASE WHEN STYPE IN ('LOCATION','NF_BOOST_TECHNOLOGY','NF_SERVICE','NF_BOOST_COVERAGE','TIMER','WORKER','UNKNOWN')
            THEN STYPE ELSE 'UNKNOWN' END AS STYPE_CAT,
       count(*) AS ROWS
FROM qd_state GROUP BY ALL
