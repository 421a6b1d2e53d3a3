"""Write pages to WARC archives and read them back."""
