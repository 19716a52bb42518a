"""Readers and writers: tables, text folders, reports and archives."""
