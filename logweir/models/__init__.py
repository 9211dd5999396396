"""Log models: baselines, forecasting, classification, clustering, templates and root causes."""
