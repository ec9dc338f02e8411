"""Individual steps of a star schema build, run in isolation to trace an unexpected row to its root cause."""
