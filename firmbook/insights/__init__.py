"""Market research on the staged registry: activities, lifecycles, contacts, names and demand."""
