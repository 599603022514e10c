"""Training, persistence, scoring, explanation and calibration of default risk models."""
