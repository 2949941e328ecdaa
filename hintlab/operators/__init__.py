"""DataFrame operators over the attempt log, the submissions and the clusters."""
