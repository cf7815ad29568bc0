"""DataFrame operators of the KPI pipeline, one module per subject."""
