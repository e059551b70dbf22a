"""DataFrame transformations from raw records to query results, and their shared skew-safe utilities."""
