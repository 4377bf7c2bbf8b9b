-- NULL category values of the measurement table replaced by UNKNOWN.
SELECT ID_FILE, ID_STATE, coalesce(STYPE, 'UNKNOWN') AS STYPE,
       coalesce(ACTIVITY_STATE, 'UNKNOWN') AS ACTIVITY_STATE, coalesce(SOURCE, 'UNKNOWN') AS SOURCE,
       coalesce(TYPE, 'UNKNOWN') AS TYPE, coalesce(BATT_CHARGE, 'UNKNOWN') AS BATT_CHARGE
FROM {{extract_measurements}} q
