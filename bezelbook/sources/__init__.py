"""Readers for tables, workbooks, CSV master data and the manufacturer's database."""
