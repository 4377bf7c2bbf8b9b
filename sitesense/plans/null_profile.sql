-- NULL count of every stored column of every raw and labelled table.
SELECT 'qb_file' AS TABLE_NAME, COLUMN_NAME, (SELECT count(*) FROM qb_file) AS ROWS, CAST(NULL_ROWS AS BIGINT) AS NULL_ROWS
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM qb_file) ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_ROWS)
UNION ALL
SELECT 'qd_state' AS TABLE_NAME, COLUMN_NAME, (SELECT count(*) FROM qd_state) AS ROWS, CAST(NULL_ROWS AS BIGINT) AS NULL_ROWS
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM qd_state) ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_ROWS)
UNION ALL
SELECT 'qd_state_gps' AS TABLE_NAME, COLUMN_NAME, (SELECT count(*) FROM qd_state_gps) AS ROWS, CAST(NULL_ROWS AS BIGINT) AS NULL_ROWS
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM qd_state_gps) ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_ROWS)
UNION ALL
SELECT 'qd_state_cell' AS TABLE_NAME, COLUMN_NAME, (SELECT count(*) FROM qd_state_cell) AS ROWS, CAST(NULL_ROWS AS BIGINT) AS NULL_ROWS
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM qd_state_cell) ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_ROWS)
UNION ALL
SELECT 'qd_state_wifi' AS TABLE_NAME, COLUMN_NAME, (SELECT count(*) FROM qd_state_wifi) AS ROWS, CAST(NULL_ROWS AS BIGINT) AS NULL_ROWS
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM qd_state_wifi) ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_ROWS)
UNION ALL
SELECT 'qd_state_sens' AS TABLE_NAME, COLUMN_NAME, (SELECT count(*) FROM qd_state_sens) AS ROWS, CAST(NULL_ROWS AS BIGINT) AS NULL_ROWS
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM qd_state_sens) ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_ROWS)
UNION ALL
SELECT 'qd_state_batt' AS TABLE_NAME, COLUMN_NAME, (SELECT count(*) FROM qd_state_batt) AS ROWS, CAST(NULL_ROWS AS BIGINT) AS NULL_ROWS
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM qd_state_batt) ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_ROWS)
UNION ALL
SELECT 'env_indoor' AS TABLE_NAME, COLUMN_NAME, (SELECT count(*) FROM env_indoor) AS ROWS, CAST(NULL_ROWS AS BIGINT) AS NULL_ROWS
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM env_indoor) ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_ROWS)
UNION ALL
SELECT 'env_outdoor' AS TABLE_NAME, COLUMN_NAME, (SELECT count(*) FROM env_outdoor) AS ROWS, CAST(NULL_ROWS AS BIGINT) AS NULL_ROWS
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM env_outdoor) ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_ROWS)
UNION ALL
SELECT 'geo_labeled' AS TABLE_NAME, COLUMN_NAME, (SELECT count(*) FROM geo_labeled) AS ROWS, CAST(NULL_ROWS AS BIGINT) AS NULL_ROWS
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM geo_labeled) ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_ROWS)
UNION ALL
SELECT 'man_labeled' AS TABLE_NAME, COLUMN_NAME, (SELECT count(*) FROM man_labeled) AS ROWS, CAST(NULL_ROWS AS BIGINT) AS NULL_ROWS
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM man_labeled) ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_ROWS)
