"""The streaming jobs, run over a replay of the stored tables."""
