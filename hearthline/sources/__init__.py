"""Readers for record tables, monthly CSV files, feed pages, mortgage rates and district boundaries."""
