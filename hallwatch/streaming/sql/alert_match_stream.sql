SELECT * FROM ${sensor_alert_job}
