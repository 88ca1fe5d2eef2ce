"""Models trained on the dataset: volume forecasting, bad-tick anomaly scoring and gap cause classification."""
