"""DataFrame-to-DataFrame building blocks: candidate joins, winner choice, skew-safe joins."""
