"""DataFrame transforms and table maintenance jobs."""
