"""Generic distributed operators, parameterized by column name, with no point-of-sale logic."""
