-- Raw category values outside the documented vocabularies.
SELECT 'qd_state.STYPE' AS COLUMN_NAME, STYPE AS RAW_VALUE, count(*) AS ROWS FROM qd_state
WHERE STYPE IS NULL OR STYPE NOT IN ('LOCATION','NF_BOOST_TECHNOLOGY','NF_SERVICE','NF_BOOST_COVERAGE','TIMER','WORKER','UNKNOWN') GROUP BY 2
UNION ALL
SELECT 'qd_state.ACTIVITY_STATE', ACTIVITY_STATE, count(*) FROM qd_state
WHERE ACTIVITY_STATE IS NULL OR ACTIVITY_STATE NOT IN ('IN_VEHICLE','ON_BICYCLE','ON_FOOT','STILL','TILTING','WALKING','UNKNOWN') GROUP BY 2
UNION ALL
SELECT 'qd_state_gps.SOURCE', SOURCE, count(*) FROM qd_state_gps
WHERE SOURCE IS NULL OR SOURCE NOT IN ('FUSED','GPS','NET') GROUP BY 2
UNION ALL
SELECT 'qd_state_cell.TYPE', TYPE, count(*) FROM qd_state_cell
WHERE TYPE IS NULL OR TYPE NOT IN ('GSM','LTE','UNKNOWN','WCDMA') GROUP BY 2
UNION ALL
SELECT 'qd_state_batt.BATT_CHARGE', BATT_CHARGE, count(*) FROM qd_state_batt
WHERE BATT_CHARGE IS NULL OR BATT_CHARGE NOT IN ('CHARGING','FULL','NOT_CHARGING','UNCHARGING','UNKNOWN') GROUP BY 2
