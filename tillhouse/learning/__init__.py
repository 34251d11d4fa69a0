"""ML on the sales fact: segmentation, churn, recommendations, demand forecasting, embeddings and anomaly detection."""
