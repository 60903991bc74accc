"""Generic relational operators that take column names and are independent of the retail data model."""
