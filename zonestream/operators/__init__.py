"""DataFrame operators: messages, zoning, aggregates, records, ordered scans."""
