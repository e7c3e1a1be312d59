"""Reports, batch pipelines and one job per query."""
