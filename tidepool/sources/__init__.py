"""Readers and writers: Parquet tables, CSV and TSV files, raw crawl lines."""
