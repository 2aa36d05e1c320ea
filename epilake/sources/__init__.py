"""Reading and landing inputs: delimited and line files, manifests, fetched payloads."""
