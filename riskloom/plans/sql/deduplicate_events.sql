SELECT * FROM validate_events WHERE arrival_no IN (SELECT kept_arrival_no FROM keyed_records)
