"""The default model: boosting, validation, experiments and saved scorers."""
