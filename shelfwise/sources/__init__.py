"""Reading raw tables, CSV exports and binary files; catalog sinks."""
