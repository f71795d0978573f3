"""DataFrame-to-DataFrame transformations, composed by the jobs in ``lintel.plans``."""
