"""DataFrame -> DataFrame operators: the reusable relational building blocks."""
