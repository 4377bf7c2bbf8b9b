-- Category restriction, time and signal features of the rows of CTE
-- shared_input (raw category columns, STIME_SEC and LEVEL).
SELECT q.*,
       CAST(dayofweek(timezone('UTC', to_timestamp(STIME_SEC))) IN (0, 6) AS INTEGER) AS WEEKEND,
       pow(10e0, LEVEL / 10e0) AS LEVEL_MW,
       CASE WHEN STYPE IN ('LOCATION','NF_BOOST_TECHNOLOGY','NF_SERVICE','NF_BOOST_COVERAGE','TIMER','WORKER','UNKNOWN') THEN STYPE ELSE 'UNKNOWN' END AS STYPE_CAT,
       CASE WHEN TYPE IN ('GSM','LTE','UNKNOWN','WCDMA') THEN TYPE ELSE 'UNKNOWN' END AS TYPE_CAT,
       CASE WHEN SOURCE IN ('FUSED','GPS','NET') THEN SOURCE ELSE 'UNKNOWN' END AS SOURCE_CAT,
       CASE WHEN BATT_CHARGE IN ('CHARGING','FULL','NOT_CHARGING','UNCHARGING','UNKNOWN') THEN BATT_CHARGE ELSE 'UNKNOWN' END AS BATT_CHARGE_CAT,
       CASE WHEN ACTIVITY_STATE IN ('IN_VEHICLE','ON_BICYCLE','ON_FOOT','STILL','TILTING','WALKING','UNKNOWN') THEN ACTIVITY_STATE ELSE 'UNKNOWN' END AS ACTIVITY_STATE_CAT,
       CASE WHEN LAG_ACTIVITY IN ('IN_VEHICLE','ON_BICYCLE','ON_FOOT','STILL','TILTING','WALKING','UNKNOWN') THEN LAG_ACTIVITY ELSE 'UNKNOWN' END AS LAG_ACTIVITY_CAT,
       CASE WHEN LEAD_ACTIVITY IN ('IN_VEHICLE','ON_BICYCLE','ON_FOOT','STILL','TILTING','WALKING','UNKNOWN') THEN LEAD_ACTIVITY ELSE 'UNKNOWN' END AS LEAD_ACTIVITY_CAT,
       CASE WHEN STIME_SEC IS NULL THEN 'UNKNOWN'
            WHEN hour(timezone('Europe/Berlin', to_timestamp(STIME_SEC))) BETWEEN 6 AND 11 THEN 'MORNING'
            WHEN hour(timezone('Europe/Berlin', to_timestamp(STIME_SEC))) BETWEEN 12 AND 17 THEN 'AFTERNOON'
            ELSE 'NIGHT' END AS TIME_DAY_CAT
FROM shared_input q
