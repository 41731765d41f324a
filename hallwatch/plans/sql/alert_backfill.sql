SELECT * FROM ${alert_match}
