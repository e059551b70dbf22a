SELECT * EXCLUDE (after_failure) FROM scan_api_skipping_failures WHERE NOT after_failure
