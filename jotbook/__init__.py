"""jotbook: a Spark-native store of keyed, tagged text notes.

Notes are kept as tables and changed by ordered command logs. The package
ingests raw request logs and bulk files, applies creates, reads, replacements
and deletes in bulk, replays logs into current or past versions of the store,
reports the service response for every command, and keeps the store current
from a stream.
"""

__all__ = ["schema", "session"]
