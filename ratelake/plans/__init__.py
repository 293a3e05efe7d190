"""End-to-end jobs: curation, incremental ETL, exploration and rating models."""
