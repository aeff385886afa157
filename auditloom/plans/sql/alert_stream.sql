-- uses: monitoring_alerts
SELECT * FROM monitoring_alerts
