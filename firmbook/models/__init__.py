"""Analytics models: typed staging views, joined intermediate views, marts and reports."""
