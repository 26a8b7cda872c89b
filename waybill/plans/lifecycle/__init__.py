"""Database-wide jobs: the initial load and the replay of all three change logs."""
