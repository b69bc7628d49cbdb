"""Readers and writers for the tables the jobs consume and produce."""

from demandkit.sources.tables import SCHEMAS, read_table
from demandkit.sources.csv import csv_scan, csv_sink

__all__ = ["SCHEMAS", "read_table", "csv_scan", "csv_sink"]
