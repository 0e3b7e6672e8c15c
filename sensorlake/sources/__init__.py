"""Data sources and sinks: table directories, landing files, the web service and relational databases."""
