"""Structured Streaming jobs that incrementally update tables from file sources.

Sources may deliver duplicate or arbitrarily late rows, and all of them must still be processed.
The jobs therefore use no watermarks: state is stored in RocksDB, and results are updated instead
of finalised.
"""
