"""Sources and sinks other than tables: topics, text files and SQL queries."""
