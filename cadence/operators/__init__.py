"""DataFrame operators: event-log analytics, profiling, text features, models
and model selection."""
