"""Readers and writers: the raw ledger, the accounts file and the attempt file
as Parquet tables, and the labelled CSV exchange formats."""
