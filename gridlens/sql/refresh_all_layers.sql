-- uses: decode_grid_events, decode_meter_readings, curate_grid_events, curate_meter_readings, continuity_kpis_monthly, feeder_asset_health, feeder_commercial_losses
SELECT 'raw_grid_events' AS table_name, count(*) AS "rows" FROM decode_grid_events
UNION ALL SELECT 'raw_meter_readings', count(*) FROM decode_meter_readings
UNION ALL SELECT 'curated_grid_events', count(*) FROM curate_grid_events
UNION ALL SELECT 'curated_meter_readings', count(*) FROM curate_meter_readings
UNION ALL SELECT 'continuity_kpis_monthly', count(*) FROM continuity_kpis_monthly
UNION ALL SELECT 'feeder_asset_health', count(*) FROM feeder_asset_health
UNION ALL SELECT 'feeder_commercial_losses', count(*) FROM feeder_commercial_losses
