"""Models trained on warehouse data. Predictive models train only on data before a final holdout period."""
