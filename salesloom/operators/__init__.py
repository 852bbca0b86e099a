"""Generic DataFrame operators, parameterized by column name and free of retail-specific logic."""
