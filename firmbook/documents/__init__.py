"""The public dataset: one nested JSON document per establishment."""
