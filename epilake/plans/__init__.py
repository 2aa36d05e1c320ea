"""The batch jobs, one module per subject, each job beside its reference SQL."""
