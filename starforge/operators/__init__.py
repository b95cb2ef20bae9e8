"""Generic DataFrame operators that take column names as arguments and don't depend on the sales schema."""
