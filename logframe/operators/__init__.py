"""DataFrame-to-DataFrame operators: structuring, aggregation, text, key phrases, analytics."""
