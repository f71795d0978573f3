"""Jobs that build, publish and backfill the reports."""
