SELECT * FROM silver_event_state
