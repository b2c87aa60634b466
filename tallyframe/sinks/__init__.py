"""Profile sinks: a queryable table, and one file per profile."""
