"""Model training, validation and explainability."""
