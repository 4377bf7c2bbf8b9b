-- Share of measurements on Wi-Fi per Europe/Berlin hour.
SELECT CAST(hour(timezone('Europe/Berlin', to_timestamp(STIME_SEC))) AS INTEGER) AS HOUR,
       count(*) AS ROWS, count(*) FILTER (WHERE WIFI_CONNECTED_INT = 1) AS WIFI_ROWS,
       count(*) FILTER (WHERE WIFI_CONNECTED_INT = 1) / count(*) AS WIFI_SHARE
FROM {{extract_measurements}} q
GROUP BY 1
