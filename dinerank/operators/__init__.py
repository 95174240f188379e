"""DataFrame-to-DataFrame operators: ingest, change capture, scoring, serving, checks."""
