"""Data sources and sinks: uploads, warehouse tables and shared scratch storage."""
