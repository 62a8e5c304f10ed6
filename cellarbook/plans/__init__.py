"""Stage jobs and the whole monthly reconciliation."""
