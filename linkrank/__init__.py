"""linkrank: wiki link-graph extraction and damped rank on Spark."""
