"""Structured Streaming jobs that process incoming files and resume from their checkpoints.

Each job stores its tables and checkpoint under one home folder and returns a configured writer.
``sinks.run_available_now`` processes the available data; ``writer.start()`` keeps it running.

Late or duplicate rows can arrive at any time, so no watermark is set and state is never evicted.
State holds only keys and small aggregates. On a cluster, use the RocksDB state store.
"""
