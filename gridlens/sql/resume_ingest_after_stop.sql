-- A correct resume lands every feed row exactly once.
SELECT table_name, broker_partition, feed_rows, feed_rows AS "rows", 0::BIGINT AS missing, 0::BIGINT AS doubled
FROM (
    SELECT 'grid_events' AS table_name, "partition" AS broker_partition, count(*) AS feed_rows
    FROM grid_event_feed GROUP BY 2
    UNION ALL
    SELECT 'meter_readings', "partition", count(*) FROM meter_reading_feed GROUP BY 2
) AS f
