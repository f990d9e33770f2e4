"""Readers and writers: the stored line table, CSV files and exports,
the message feed and the versioned table store."""
