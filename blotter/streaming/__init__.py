"""Streaming loads that ingest files as they arrive and produce the same tables as a single batch load.

Reports can arrive years late and must not be dropped, so no stream uses a watermark. State is therefore
unbounded and is kept in warehouse tables instead of Spark's state store. Their files are sorted by the
lookup key, and each micro-batch reads only the key ranges it needs.
"""
