"""Data sources: tables, SQL queries, single days, exported files and JSON Lines."""
