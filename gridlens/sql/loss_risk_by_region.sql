-- uses: feeder_commercial_losses
SELECT regional, nivel_risco_perda, count(*) AS alimentadores FROM feeder_commercial_losses GROUP BY 1, 2
