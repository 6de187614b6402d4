"""DataFrame operators: views, reports, merges and checks over the stored tables."""
