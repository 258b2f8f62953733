"""The six analytics views, their publication, and the serving queries for dashboards and clients."""
