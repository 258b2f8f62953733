"""Lake operations: deployment, the catalogue, run monitoring, lineage and access audits."""
