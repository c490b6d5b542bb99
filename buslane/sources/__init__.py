"""Data sources and sinks: folders, archived tables, the message broker and the source database."""
