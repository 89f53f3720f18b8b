"""Continuous and incremental scoring as ledger rows or workbooks arrive."""
