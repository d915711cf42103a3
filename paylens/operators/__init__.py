"""DataFrame-to-DataFrame operators: cleansing, quality rules, merges, velocity, reports."""
