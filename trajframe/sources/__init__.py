"""Sources and sinks: the atom table, raw trajectory text, staged tables, text export."""

from trajframe.sources.tables import ATOM_COLUMNS, ATOM_SCHEMA, FRAME_KEY, read_atoms, read_table, table_path

__all__ = ["ATOM_COLUMNS", "ATOM_SCHEMA", "FRAME_KEY", "read_atoms", "read_table", "table_path"]
