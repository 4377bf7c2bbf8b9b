-- Location fixes inside the default box, bounds inclusive.
SELECT ID_STATE, ID_FILE, LTIME, SOURCE, SPEED, ACCURACY, LON, LAT
FROM qd_state_gps WHERE LAT BETWEEN 50 AND 51 AND LON BETWEEN 8 AND 10
