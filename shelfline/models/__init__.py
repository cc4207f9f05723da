"""Forecasting, segmentation and estimation models trained on sales and order history."""
