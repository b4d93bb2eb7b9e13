"""DataFrame -> DataFrame operators over decoded reports."""
