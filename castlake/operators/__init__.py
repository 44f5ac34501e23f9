"""DataFrame-in, DataFrame-out operators: silver, gold, dashboard, catalog, timeline, audio, A/B."""
