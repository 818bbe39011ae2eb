"""Record linkage jobs that find links between customers, names and addresses missed by exact matching."""
