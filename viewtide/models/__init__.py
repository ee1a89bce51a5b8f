"""Lightweight ML models for forecasting counters, imputing missing values and segmenting videos."""
