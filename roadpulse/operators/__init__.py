"""DataFrame steps shared by the jobs: cleaning and ordered per-key operators."""
