"""DataFrame-to-DataFrame operators: feed parsing, rule matching, entities, geocoding, enrichment,
stores and analytics."""
