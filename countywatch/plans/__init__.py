"""Load jobs and report queries, each a DataFrame plan."""
