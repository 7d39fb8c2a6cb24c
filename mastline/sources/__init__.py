"""Readers and writers for logger files, sample folders, tables and reports."""
