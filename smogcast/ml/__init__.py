"""Model registry, linear scoring and fitting, tree ensembles, metrics and explanations."""
