SELECT * EXCLUDE (received_at, reason) FROM checked_records WHERE reason IS NULL
