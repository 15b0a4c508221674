"""Training-data operators: quality rules, deduplication, mixing, tokenising, formatting and extraction."""
