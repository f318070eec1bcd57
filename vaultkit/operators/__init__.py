"""DataFrame-to-DataFrame operators: vault objects, ordering, time, merges."""
