"""Reports built on the core operators: data quality, sources, timelines, ratings and what-if scores."""
