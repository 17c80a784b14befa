"""End-to-end jobs that read a folder of uploads and write a folder of enriched histories."""
