"""Structured Streaming jobs that incrementally update a table as source files arrive.

Transactions and valuations can arrive months late and must still be processed, so no job sets
a watermark. Without one, Spark never evicts state. Streaming state is therefore used only where
it stays bounded; unbounded history is written to Parquet logs instead.
"""
