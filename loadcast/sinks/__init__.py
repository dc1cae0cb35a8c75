"""Output sinks: warehouse tables that support upserts, and scratch tables that truncate lineage."""
