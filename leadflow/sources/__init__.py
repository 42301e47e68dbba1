"""Reading the raw campaign tables and writing report files."""
