"""Merge regional police records into a master database and build star schemas for reporting with Spark."""
