"""Writers: text lines, keyed versioned serving tables and topics."""

from tarmac.sinks.tables import VersionedTable, latest_by_key, upsert, upsert_table

__all__ = ["VersionedTable", "latest_by_key",
           "upsert", "upsert_table"
           ]
