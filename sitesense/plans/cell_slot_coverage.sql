-- States by the SIM slots their cell rows cover.
WITH c AS (
  SELECT ID_FILE, ID_STATE, bool_or(SLOT = 0) AS s0, bool_or(SLOT = 1) AS s1,
         bool_or(SLOT IS NULL OR SLOT NOT IN (0, 1)) AS sx
  FROM qd_state_cell GROUP BY ID_FILE, ID_STATE
),
p AS (
  SELECT CASE WHEN c.ID_STATE IS NULL THEN 'NONE' WHEN c.sx THEN 'OTHER'
              WHEN c.s0 AND c.s1 THEN 'SLOT0_AND_1' WHEN c.s0 THEN 'SLOT0_ONLY' ELSE 'SLOT1_ONLY' END AS PATTERN
  FROM qd_state s LEFT JOIN c ON c.ID_FILE = s.ID_FILE AND c.ID_STATE = s.ID
),
names(PATTERN) AS (VALUES ('SLOT0_ONLY'), ('SLOT0_AND_1'), ('SLOT1_ONLY'), ('NONE'), ('OTHER'))
SELECT n.PATTERN, CAST(count(p.PATTERN) AS BIGINT) AS STATES FROM names n LEFT JOIN p ON p.PATTERN = n.PATTERN GROUP BY n.PATTERN
