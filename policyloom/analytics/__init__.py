"""Management metrics, histories and network analytics derived from the same sources as the report."""
