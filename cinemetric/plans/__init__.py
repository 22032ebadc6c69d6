"""Table storage and multi-step jobs: materialization, views, layer refresh."""
