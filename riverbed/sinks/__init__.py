"""Writers: key-value hashes, keyed tables, document indexes, text, CSV, topics and buffered writers.

Every writer that may be retried is either a keyed overwrite (a replay
leaves the same final state) or documented as at-least-once.
"""
