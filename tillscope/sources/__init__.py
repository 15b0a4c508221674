"""Readers and writers: typed line exports, raw text exports, workbooks and result tables."""
