"""Readers and writers: tables, CSV catalogues, text files, JSON stock
snapshot documents, reports and the event log."""
