-- One 0/1 indicator per declared vocabulary value.
SELECT ID_FILE, ID_STATE,
       CAST(coalesce(STYPE = 'LOCATION', false) AS INTEGER) AS STYPE_LOCATION,
       CAST(coalesce(STYPE = 'NF_BOOST_TECHNOLOGY', false) AS INTEGER) AS STYPE_NF_BOOST_TECHNOLOGY,
       CAST(coalesce(STYPE = 'NF_SERVICE', false) AS INTEGER) AS STYPE_NF_SERVICE,
       CAST(coalesce(STYPE = 'NF_BOOST_COVERAGE', false) AS INTEGER) AS STYPE_NF_BOOST_COVERAGE,
       CAST(coalesce(STYPE = 'TIMER', false) AS INTEGER) AS STYPE_TIMER,
       CAST(coalesce(STYPE = 'WORKER', false) AS INTEGER) AS STYPE_WORKER,
       CAST(coalesce(STYPE = 'UNKNOWN', false) AS INTEGER) AS STYPE_UNKNOWN,
       CAST(coalesce(TYPE = 'GSM', false) AS INTEGER) AS TYPE_GSM,
       CAST(coalesce(TYPE = 'LTE', false) AS INTEGER) AS TYPE_LTE,
       CAST(coalesce(TYPE = 'UNKNOWN', false) AS INTEGER) AS TYPE_UNKNOWN,
       CAST(coalesce(TYPE = 'WCDMA', false) AS INTEGER) AS TYPE_WCDMA,
       CAST(coalesce(SOURCE = 'FUSED', false) AS INTEGER) AS SOURCE_FUSED,
       CAST(coalesce(SOURCE = 'GPS', false) AS INTEGER) AS SOURCE_GPS,
       CAST(coalesce(SOURCE = 'NET', false) AS INTEGER) AS SOURCE_NET,
       CAST(coalesce(BATT_CHARGE = 'CHARGING', false) AS INTEGER) AS BATT_CHARGE_CHARGING,
       CAST(coalesce(BATT_CHARGE = 'FULL', false) AS INTEGER) AS BATT_CHARGE_FULL,
       CAST(coalesce(BATT_CHARGE = 'NOT_CHARGING', false) AS INTEGER) AS BATT_CHARGE_NOT_CHARGING,
       CAST(coalesce(BATT_CHARGE = 'UNCHARGING', false) AS INTEGER) AS BATT_CHARGE_UNCHARGING,
       CAST(coalesce(BATT_CHARGE = 'UNKNOWN', false) AS INTEGER) AS BATT_CHARGE_UNKNOWN,
       CAST(coalesce(ACTIVITY_STATE = 'IN_VEHICLE', false) AS INTEGER) AS ACTIVITY_STATE_IN_VEHICLE,
       CAST(coalesce(ACTIVITY_STATE = 'ON_BICYCLE', false) AS INTEGER) AS ACTIVITY_STATE_ON_BICYCLE,
       CAST(coalesce(ACTIVITY_STATE = 'ON_FOOT', false) AS INTEGER) AS ACTIVITY_STATE_ON_FOOT,
       CAST(coalesce(ACTIVITY_STATE = 'STILL', false) AS INTEGER) AS ACTIVITY_STATE_STILL,
       CAST(coalesce(ACTIVITY_STATE = 'TILTING', false) AS INTEGER) AS ACTIVITY_STATE_TILTING,
       CAST(coalesce(ACTIVITY_STATE = 'WALKING', false) AS INTEGER) AS ACTIVITY_STATE_WALKING,
       CAST(coalesce(ACTIVITY_STATE = 'UNKNOWN', false) AS INTEGER) AS ACTIVITY_STATE_UNKNOWN
FROM {{extract_measurements}} q
