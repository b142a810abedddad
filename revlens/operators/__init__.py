"""DataFrame-in, DataFrame-out operators: preparation, sampling, features, models, metrics, reports, profiles."""
