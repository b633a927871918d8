"""Readers and writers: source tables, the layered warehouse and the workbook decoder."""
