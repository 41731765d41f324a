SELECT * EXCLUDE (broker_time) FROM ${decoded_alert_messages}
