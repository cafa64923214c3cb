"""Forecasting models, each fitted and applied as a Spark job."""
