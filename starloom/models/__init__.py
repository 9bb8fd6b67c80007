"""Models trained on a stored star schema. Predictive models are evaluated on the latest sales."""
