"""Readers and writers: Parquet inputs, JDBC extracts, file exports, JSON manifests."""
