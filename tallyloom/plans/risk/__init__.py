"""Credit-risk jobs that derive features and default probabilities from applications and five history tables."""
