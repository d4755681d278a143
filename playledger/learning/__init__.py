"""Models trained on the listening history. Predictive models are evaluated on held-out dates."""
