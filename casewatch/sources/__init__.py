"""Sources and sinks: stored tables, delimited feed files and relational databases."""
