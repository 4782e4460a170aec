"""Named jobs: each reads the tables it needs from a folder and returns its result."""
