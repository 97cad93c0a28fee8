"""DataFrame-to-DataFrame operators: scoring, facts, runs, limits and sketches."""
