"""Training, persistence and evaluation of machine learning scorers."""
