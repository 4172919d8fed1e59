"""Market basket analysis and combo profit estimates."""
