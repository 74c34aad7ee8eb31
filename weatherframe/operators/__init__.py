"""DataFrame-to-DataFrame operators: parsing, policies, aggregates, profiles."""
