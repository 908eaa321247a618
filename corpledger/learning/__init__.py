"""Models fitted with Spark: record linkage, risk scoring, forecasting and outlier detection."""
