"""Models trained on the logs. Predictive models are trained only on rows before a cutoff date."""
