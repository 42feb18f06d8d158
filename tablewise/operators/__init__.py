"""DataFrame-in, DataFrame-out operators: cleaning, summaries, profiles, distributions and joins."""
