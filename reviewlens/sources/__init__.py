"""Readers and writers: typed scans of the landed tables, store URLs and
records, CSV exports stored as lines or files, stored pages, stopwords, and
CSV/TSV outputs."""
