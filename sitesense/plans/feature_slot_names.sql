-- Names of the feature vector slots in order.
WITH c AS {{_category_index}},
items(pos, item, grp) AS (VALUES
  (1, 'ACCURACY', NULL), (2, 'ACTIVITY_CONFID', NULL), (3, NULL, 'ACTIVITY_STATE'), (4, NULL, 'BATT_CHARGE'),
  (5, 'DISTANCE_IMPUTE', NULL), (6, 'GPS_DELAY_IMPUTE', NULL), (7, NULL, 'LAG_ACTIVITY'), (8, 'LAG_LTIME', NULL),
  (9, 'LAG_SPEED', NULL), (10, NULL, 'LEAD_ACTIVITY'), (11, 'LEAD_LTIME', NULL), (12, 'LEAD_SPEED', NULL),
  (13, 'LEVEL_MW_IMPUTE', NULL), (14, 'LIGHT_IMPUTE', NULL), (15, 'MAGNET_X_IMPUTE', NULL),
  (16, 'MAGNET_Y_IMPUTE', NULL), (17, 'MAGNET_Z_IMPUTE', NULL), (18, 'PROXIMITY_IMPUTE', NULL),
  (19, 'QUAL_IMPUTE', NULL), (20, NULL, 'SOURCE'), (21, 'SPEED_IMPUTE', NULL), (22, NULL, 'STYPE'),
  (23, NULL, 'TIME_DAY'), (24, NULL, 'TYPE'), (25, 'WEEKEND', NULL), (26, 'WIFI_CONNECTED_INT', NULL)
),
e AS (
  SELECT pos, 0 AS sub, item AS NAME FROM items WHERE grp IS NULL
  UNION ALL
  SELECT i.pos, c.CAT_INDEX, i.grp || '_CAT_INDEX_HOT_' || c.CAT_VALUE
  FROM items i JOIN c ON c.COLUMN_NAME = i.grp || '_CAT'
  WHERE c.CAT_INDEX < (SELECT max(CAT_INDEX) FROM c c2 WHERE c2.COLUMN_NAME = c.COLUMN_NAME)
)
SELECT CAST(row_number() OVER (ORDER BY pos, sub) - 1 AS INTEGER) AS SLOT, NAME FROM e
