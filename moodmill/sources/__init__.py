"""Readers for the input tables, SQL queries and scraper dumps."""
