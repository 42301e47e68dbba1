"""Incremental jobs: arriving attempts, dialer rows, sales and lead loads are
merged into keyed result tables with Structured Streaming."""
