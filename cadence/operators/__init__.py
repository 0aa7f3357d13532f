"""DataFrame-to-DataFrame operators: features, agreement, clustering, stability,
context, outcomes, prediction, explanation and data preparation."""
