"""Statistical models. Each is fitted on aggregated counts, so training never iterates over the large tables."""
