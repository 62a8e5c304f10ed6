"""Structured Streaming jobs that keep the per-SKU best web post, revenue and
the premium segment current while export files arrive."""
