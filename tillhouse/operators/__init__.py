"""General-purpose DataFrame operators. None requires a whole table, or all rows of one key, in a single task."""
