"""Models trained on sales data and the grader's call log."""
