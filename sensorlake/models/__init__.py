"""Models trained on readings: forecasting, silence risk and daily profile clustering."""
