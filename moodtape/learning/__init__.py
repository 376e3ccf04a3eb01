"""Models fitted on the pipeline's tables, using MLlib or moments aggregated in Spark."""
