-- States whose upload file is not registered.
SELECT ID, ID_FILE, DAY, MONTH, YEAR, STIME, STYPE, ACTIVITY_STATE, ACTIVITY_CONFID
FROM qd_state s WHERE NOT EXISTS (SELECT 1 FROM qb_file f WHERE f.ID_FILE = s.ID_FILE)
