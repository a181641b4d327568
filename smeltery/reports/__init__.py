"""Reports and additional gold tables: revenue, customers, users, load monitoring, data quality."""
