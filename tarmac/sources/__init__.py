"""Readers: flight tables, raw CSV folders and topics."""

from tarmac.sources.lines import read_partitioned_year, scan_lines, scan_year
from tarmac.sources.tables import flight_lines, lines_of_year, read_table, table_path
from tarmac.sources.topics import read_topic, topic_list

__all__ = ["flight_lines", "lines_of_year", "read_partitioned_year", "read_table",
           "read_topic", "scan_lines", "scan_year", "table_path", "topic_list"]
