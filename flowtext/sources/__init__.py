"""Input tables: readers and the flow data dictionary."""

from flowtext.sources.tables import read_csv_header, read_csv_headerless, read_table

__all__ = ["read_csv_header", "read_csv_headerless", "read_table"]
