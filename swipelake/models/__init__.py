"""Models for fraud scoring, card segmentation, anomaly detection and spend forecasting."""
