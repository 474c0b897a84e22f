"""I/O for tables, record formats, brokers and job output directories."""
