"""ML models trained on order data: failure risk, revenue forecasting and customer segmentation."""
