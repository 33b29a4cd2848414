"""DataFrame operators shared by the jobs: dedup, first-seen, top-n, previous value."""
