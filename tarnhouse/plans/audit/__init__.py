"""Platform audit models and jobs: loads, file transfers, audit chains, costs and model lineage."""
