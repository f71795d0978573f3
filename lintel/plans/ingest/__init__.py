"""Jobs that ingest API responses and workbooks and keep stored tables up to date."""
