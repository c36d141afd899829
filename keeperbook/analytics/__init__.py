"""Reports on keeper activity, rewards and service quality."""
