WITH examples AS (SELECT * FROM {{_training_shared}} QUALIFY row_number() OVER (PARTITION BY ROW_ID) = 1),
scored AS (SELECT h.MODEL, h.Y AS TRUE_CLASS, h.PREDICTION, e.* FROM holdout_scores h JOIN examples e USING (ROW_ID)),
slices AS (
  SELECT MODEL, TRUE_CLASS, PREDICTION, 'SOURCE_TABLE' AS SLICE_NAME, SOURCE_TABLE AS SLICE_VALUE FROM scored
  UNION ALL SELECT MODEL, TRUE_CLASS, PREDICTION, 'STYPE_CAT', STYPE_CAT FROM scored
  UNION ALL SELECT MODEL, TRUE_CLASS, PREDICTION, 'TYPE_CAT', TYPE_CAT FROM scored
  UNION ALL SELECT MODEL, TRUE_CLASS, PREDICTION, 'SOURCE_CAT', SOURCE_CAT FROM scored
  UNION ALL SELECT MODEL, TRUE_CLASS, PREDICTION, 'BATT_CHARGE_CAT', BATT_CHARGE_CAT FROM scored
  UNION ALL SELECT MODEL, TRUE_CLASS, PREDICTION, 'ACTIVITY_STATE_CAT', ACTIVITY_STATE_CAT FROM scored
  UNION ALL SELECT MODEL, TRUE_CLASS, PREDICTION, 'LAG_ACTIVITY_CAT', LAG_ACTIVITY_CAT FROM scored
  UNION ALL SELECT MODEL, TRUE_CLASS, PREDICTION, 'LEAD_ACTIVITY_CAT', LEAD_ACTIVITY_CAT FROM scored
  UNION ALL SELECT MODEL, TRUE_CLASS, PREDICTION, 'TIME_DAY_CAT', TIME_DAY_CAT FROM scored)
SELECT MODEL, SLICE_NAME, SLICE_VALUE, count(*) AS ROWS,
       count(*) FILTER (TRUE_CLASS = 0 AND PREDICTION = 1) AS FALSE_OUTDOOR,
       count(*) FILTER (TRUE_CLASS = 1 AND PREDICTION = 0) AS FALSE_INDOOR,
       (FALSE_OUTDOOR + FALSE_INDOOR) / ROWS AS ERROR_RATE
FROM slices GROUP BY ALL
