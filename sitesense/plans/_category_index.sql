-- Category values of the labelled rows by falling frequency.
WITH f AS {{_training_shared}},
v AS (
  SELECT 'STYPE_CAT' AS COLUMN_NAME, STYPE_CAT AS CAT_VALUE FROM f
  UNION ALL SELECT 'TYPE_CAT', TYPE_CAT FROM f
  UNION ALL SELECT 'SOURCE_CAT', SOURCE_CAT FROM f
  UNION ALL SELECT 'BATT_CHARGE_CAT', BATT_CHARGE_CAT FROM f
  UNION ALL SELECT 'ACTIVITY_STATE_CAT', ACTIVITY_STATE_CAT FROM f
  UNION ALL SELECT 'LAG_ACTIVITY_CAT', LAG_ACTIVITY_CAT FROM f
  UNION ALL SELECT 'LEAD_ACTIVITY_CAT', LEAD_ACTIVITY_CAT FROM f
  UNION ALL SELECT 'TIME_DAY_CAT', TIME_DAY_CAT FROM f
),
c AS (SELECT COLUMN_NAME, CAT_VALUE, count(*) AS ROWS FROM v GROUP BY ALL)
SELECT COLUMN_NAME, CAT_VALUE, ROWS,
       CAST(row_number() OVER (PARTITION BY COLUMN_NAME ORDER BY ROWS DESC, CAT_VALUE COLLATE "C" ASC) - 1 AS INTEGER) AS CAT_INDEX
FROM c
