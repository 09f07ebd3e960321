"""End-to-end plans: the six-table metrics pipeline, reports and named jobs."""
