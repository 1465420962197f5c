"""Generic DataFrame operators, parameterized by column name and independent of any specific table."""
