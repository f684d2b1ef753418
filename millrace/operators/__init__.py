"""DataFrame-to-DataFrame transforms. Failures are reported in columns, not raised, and no operator writes data."""
