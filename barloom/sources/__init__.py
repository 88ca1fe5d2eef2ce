"""Readers for tables, CSV lists, calendar documents and store folders."""
