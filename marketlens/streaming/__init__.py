"""Structured Streaming jobs that incrementally update stored metrics.

None of them uses a watermark. Rows can arrive weeks late and duplicates can arrive arbitrarily far
apart, and totals must still be correct. The trade-off is that state grows with the number of keys;
it is partitioned by key and stored on disk.
"""
