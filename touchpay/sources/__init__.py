"""Sources and shared storage: warehouse tables, CSV exports, SQL queries, run folders."""
