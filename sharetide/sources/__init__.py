"""Input readers (Parquet tables, the bulk export, xlsx workbooks) and output storage."""
