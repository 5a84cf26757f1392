"""DataFrame operators: enrichment, reports, top-k, de-duplication,
partition writes and catalog operations."""
