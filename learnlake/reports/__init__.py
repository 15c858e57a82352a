"""Reports: dashboard sections, mastery across the content taxonomy, and approximate monitoring metrics."""
