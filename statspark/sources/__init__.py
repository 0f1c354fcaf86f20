"""Readers for the tables and files the jobs consume."""

from statspark.sources.csv import scan_csv_header, scan_csv_named
from statspark.sources.images import scan_gray_images, scan_images, to_grayscale
from statspark.sources.tables import read_table

__all__ = ["read_table", "scan_csv_named", "scan_csv_header", "scan_gray_images", "scan_images", "to_grayscale"]
