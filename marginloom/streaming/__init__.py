"""Structured Streaming versions of the pipeline stages, built from the same transformations as the batch jobs.

Vouchers and workbooks can arrive months late and must still be processed, so no stream uses a watermark. State is
stored off-heap in RocksDB. Each stream processes all available input and then stops. Rerunning it with the same
``output_dir`` resumes from its checkpoint.
"""
