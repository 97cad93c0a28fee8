"""Composed jobs: reports over the fact table, profiles of the landing log,
refresh runs against the fact store, and the named jobs over a table root."""
