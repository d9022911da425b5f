"""Plans: the build wiring and the runnable jobs over a directory of landed tables."""
