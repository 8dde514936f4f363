"""DataFrame operators: staging, conversation and agent models, reports, checks."""
