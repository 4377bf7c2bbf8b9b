-- Labelled rows with the parsed UTC time (TS), its epoch seconds, Y, the
-- Wi-Fi flag as int and the keyed sampling and split numbers.
WITH u AS {{_labelled_union}},
p AS (
  SELECT u.*,
         CASE WHEN regexp_matches(STIME, '^\s*(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d{1,9})?\s*$')
              THEN try_strptime(
                regexp_extract(STIME, '^\s*(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d{1,9})?\s*$', 1) || '-' ||
                regexp_extract(STIME, '^\s*(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d{1,9})?\s*$', 2) || '-' ||
                regexp_extract(STIME, '^\s*(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d{1,9})?\s*$', 3) || ' ' ||
                regexp_extract(STIME, '^\s*(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d{1,9})?\s*$', 4) || ':' ||
                regexp_extract(STIME, '^\s*(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d{1,9})?\s*$', 5) || ':' ||
                regexp_extract(STIME, '^\s*(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d{1,9})?\s*$', 6) || '.' ||
                substr(substr(regexp_extract(STIME, '^\s*(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d{1,9})?\s*$', 7), 2) || '000000', 1, 6),
                '%Y-%m-%d %H:%M:%S.%f')
         END AS TS
  FROM u
)
SELECT p.*,
       epoch_us(TS) // 1000000 AS STIME_SEC,
       CAST(CASE WHEN ENV_LABEL IN ('METRO', 'INDOOR', 'i') THEN 0 ELSE 1 END AS INTEGER) AS Y,
       CAST(WIFI_CONNECTED AS INTEGER) AS WIFI_CONNECTED_INT,
       ('0x' || substr(md5('sample:2021:' || CAST(ROW_ID AS VARCHAR)), 1, 8))::BIGINT / 4294967296e0 AS U_SAMPLE,
       ('0x' || substr(md5('split:42:' || CAST(ROW_ID AS VARCHAR)), 1, 8))::BIGINT / 4294967296e0 AS U_SPLIT,
       CASE WHEN SOURCE_TABLE = 'env_indoor' THEN 0.633e0
            WHEN SOURCE_TABLE = 'env_outdoor' THEN 1e0
            WHEN SOURCE_TABLE = 'geo_labeled' AND ENV_LABEL IN ('i', 'o') THEN 1e0
            WHEN SOURCE_TABLE = 'geo_labeled' AND ENV_LABEL = 'v' THEN 0.009e0
            WHEN SOURCE_TABLE = 'man_labeled' AND ENV_LABEL IN ('METRO', 'INDOOR') THEN 0.093e0
            WHEN SOURCE_TABLE = 'man_labeled' AND ENV_LABEL IS NOT NULL THEN 1e0
            ELSE 0e0 END AS RATE
FROM p
