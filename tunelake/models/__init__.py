"""Models trained on the event log. Predictive models train only on data before their cutoff."""
