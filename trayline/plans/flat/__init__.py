"""The flat model: every raw row, lightly cleaned, for exploring the data as it was exported."""
