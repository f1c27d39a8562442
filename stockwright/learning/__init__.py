"""Machine learning models for sales and review data, trained on the full dataset without sampling."""
