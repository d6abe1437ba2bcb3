"""Query plans built from the operators: dashboards and batch jobs."""
