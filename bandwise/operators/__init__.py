"""Building blocks shared by the queries: month slices and policy joins,
the current-filing choice, constraint checks and the Markov long-run solve."""
